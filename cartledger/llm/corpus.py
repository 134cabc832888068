"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.operators.joins import broadcast_if_small
from cartledger.session import session_settings
from cartledger.sources.scratch import materialize

# Estimated size of a document key in a broadcast table.
KEY_BYTES = 96

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(text: Column | str) -> Column:
    """Return non-null, valid UTF-8 text that a Python worker can always decode."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only ASCII letters, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column | str, pattern: str = r"\S+") -> Column:
    """Extract ``pattern`` matches, splitting on ASCII whitespace by default. Null yields ``[]``."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def sliding_windows(
    items: Column, width: int, num_windows: Column, *extra_cols: Column
) -> Column:
    """Return the first ``num_windows`` windows of an array as null-padded structs ``w0, w1, ...``.

    The arrays in ``extra_cols`` are zipped in as additional struct fields.
    """
    shifted = (F.slice(items, i + 1, num_windows).alias(f"w{i}") for i in range(width))
    return F.arrays_zip(*shifted, *extra_cols)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unit_hash(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def document_key(docs_df: DataFrame) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs."""
    return F.struct(docs_df["doc_id"], F.xxhash64(docs_df["text"]).alias("text_hash"))


def match_documents(docs_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs_df`` against the ``document`` keys of a materialized table."""
    keys_df = broadcast_if_small(lookup_df.select("document"), KEY_BYTES)
    return docs_df.join(keys_df, document_key(docs_df) == keys_df["document"], how)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files, which are no longer needed."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
