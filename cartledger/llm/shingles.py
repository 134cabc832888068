"""Build per-document shingle sets, ordered by document frequency across the corpus.

Most shingles occur once and cannot appear in any intersection, so each set is reduced to its size
and its shared shingles. A document with too few shared shingles cannot be a near-duplicate.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingle
counts and sends them as packed arrays to the owning buckets, which sum them and return the totals
above one. Even a hot shingle found in a third of all documents is thus shuffled once per block.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cartledger.llm.batches import (
    DictionaryEncodedWords,
    balanced_slices,
    prepare_workers,
)
from cartledger.llm.corpus import document_key, sanitize_text

_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_SETS_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "commonness": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "other_prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


def build_ordered_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    num_orderings: int,
    block_bytes: int,
) -> DataFrame:
    """Return one row per input row with its ``document`` key and shingle set ``size``.

    Sets with enough shared shingles to reach ``threshold`` also get a ``fingerprint``, their
    ``shared`` shingles, a rarest-first ``prefix``, ``other_prefixes`` under ``num_orderings - 1``
    independent orderings, and ``commonness``, the mean log document frequency of their shingles.
    Shingles that occur once sort first in every ordering and are omitted from the prefixes.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    text_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    num_blocks = max(
        math.ceil(text_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(
        num_blocks, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles = np.concatenate(hash_shingles(block["text"], width))
        slots, counts = np.unique(
            _compute_slots(shingles, num_blocks), return_counts=True
        )
        buckets, starts = np.unique(slots >> 32, return_index=True)
        keys, counts = (_pack_values(values, starts) for values in (slots, counts))
        block_ids = [block["block"][0].as_py()] * len(buckets)
        return pa.table(
            [block_ids, buckets.tolist(), keys, counts], schema=_COUNTS_SCHEMA
        )

    def summarize_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets = hash_shingles(block["text"], width)
        counts = _lookup_counts(
            _compute_slots(np.concatenate(sets), num_blocks), totals
        )
        counts = np.split(counts, np.cumsum([len(shingles) for shingles in sets])[:-1])
        rows = [
            _summarize_set(*pair, threshold, num_orderings)
            for pair in zip(sets, counts)
        ]
        return pa.Table.from_pylist(rows, _SETS_SCHEMA).add_column(
            0, "document", block["document"]
        )

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        """Group by id, assigning ids to partitions round-robin to avoid hash partitioning skew."""
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    texts = docs.select(
        document_key(docs).alias("document"), sanitize_text("text").alias("text")
    )
    with_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("document"), num_blocks).cast("int")
    )
    # Both passes over the blocks reuse this shuffle.
    by_block = group_by_id(with_block, "block")
    counts = by_block.applyInArrow(
        count_block_shingles, from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = group_by_id(counts, "bucket").applyInArrow(
        _aggregate_counts, from_arrow_schema(_COUNTS_SCHEMA)
    )
    schema = StructType([texts.schema["document"], *from_arrow_schema(_SETS_SCHEMA)])
    return by_block.cogroup(group_by_id(totals, "block")).applyInArrow(
        summarize_block, schema
    )


def hash_shingles(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    sets = []
    for chunk in texts.chunks:
        for part in balanced_slices(chunk):
            words = DictionaryEncodedWords.of(pc.ascii_lower(chunk[part]))
            word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
            # Pad each text with zeros so its windows do not overlap the next text.
            padded = np.insert(
                hashes[words.codes], np.repeat(words.starts[1:], width), 0
            )
            windows = np.zeros(len(padded) - width, np.uint64)
            for offset in range(width):
                windows = _splitmix64(windows ^ padded[offset : offset + len(windows)])
            for i, (start, stop) in enumerate(pairwise(words.starts.tolist())):
                count = max(stop - start - width + 1, min(stop - start, 1))
                sets.append(_sorted_unique(windows[start + i * width :][:count]))
    return sets


def _aggregate_counts(requests: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per block, the totals above one for its keys."""
    keys, lengths = _unpack_values(requests["keys"])
    _, group = np.unique(keys, return_inverse=True)
    totals = np.minimum(
        np.bincount(group, _unpack_values(requests["counts"])[0]), 2**32 - 1
    )[group]
    shared = np.flatnonzero(totals > 1)
    starts = np.searchsorted(shared, np.cumsum(lengths) - lengths)
    columns = [_pack_values(values[shared], starts) for values in (keys, totals)]
    responses = pa.table(
        [requests["block"], requests["bucket"], *columns], schema=_COUNTS_SCHEMA
    )
    return responses.filter(pc.greater(pc.binary_length(responses["keys"]), 0))


def _lookup_counts(slots: np.ndarray, totals: pa.Table) -> np.ndarray:
    keys, lengths = _unpack_values(totals["keys"])
    buckets = np.repeat(totals["bucket"].to_numpy().astype(np.uint64), lengths)
    indices = pc.index_in(slots, pa.array(buckets << 32 | keys)).fill_null(len(keys))
    return np.append(_unpack_values(totals["counts"])[0], np.uint32(1))[
        indices.to_numpy()
    ]


def _summarize_set(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction, num_orderings: int
) -> dict:
    shared = shingles[counts > 1]
    prefix_length = len(shared) - math.ceil(threshold * len(shingles)) + 1
    if prefix_length < 1 or len(shingles) == 0:
        return {"size": len(shingles)}
    sort_keys = [
        counts[counts > 1],
        *(_splitmix64(shared + seed) for seed in range(1, num_orderings)),
    ]
    signed = shared.view(np.int64)
    prefixes = [
        signed[np.argsort(key, kind="stable")[:prefix_length]] for key in sort_keys
    ]
    return {
        "size": len(shingles),
        "fingerprint": xxhash.xxh3_128_digest(shingles.tobytes()),
        "commonness": float(np.log(counts).mean()),
        "shared": signed,
        "prefix": prefixes[0],
        "other_prefixes": prefixes[1:],
    }


def _compute_slots(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map shingles to counter slots, with the bucket in the high 32 bits and the key in the low.

    Collisions are rare. They inflate the counts but never change the result.
    """
    return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF


def _pack_values(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    as_uint32 = values.astype(np.uint32)
    return [
        as_uint32[start:stop].tobytes()
        for start, stop in pairwise([*starts, len(values)])
    ]


def _unpack_values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row lengths of a column built by ``_pack_values``."""
    rows = column.to_pylist()
    return (
        np.frombuffer(b"".join(rows), np.uint32),
        np.fromiter(map(len, rows), np.int64) // 4,
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
