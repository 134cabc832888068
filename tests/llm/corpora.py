"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "attempts block count document entity hits label n_tokens n_words position score shingle size "
    "spans start stratum window words"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "12 345 !?"),
    (9005, "Ünï\u3000cödé\x85İΣ ﬁ 東京 😀 á \x00 <s> <|endoftext|>\x1c"),
    (9006, "a row that is there twice"),
    (9006, "a row that is there twice"),
    (9007, "one id with a first text"),
    (9007, "one id and quite another"),
    (None, "a row without an id"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, plus ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ko ri tu me sa lo ni fe du"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())
