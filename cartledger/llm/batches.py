"""Helpers for processing Arrow string arrays within a task using bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cartledger.workers import ship_package

DEFAULT_BATCH_BYTES = 4 * 2**20

# Spark's 64 MiB default suits short rows. Text data hits that limit in every batch, and each task
# then holds several such buffers off-heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to workers and lower the Arrow batch size unless it is already set."""
    ship_package(spark)
    spark.conf.set(
        _TRANSFER_SETTING, spark.conf.get(_TRANSFER_SETTING, str(_TRANSFER_BYTES))
    )


def balanced_slices(
    texts: pa.Array, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> Iterator[slice]:
    """Split non-null texts into slices of similar byte size, targeting at most ``batch_bytes``.

    Unused memory is released to the OS after the last slice. Workers are reused across tasks, so
    their allocators would otherwise retain the peak memory of every operator they have run.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    total_bytes = end_offsets.max(initial=0)
    split_offsets = np.linspace(
        0, total_bytes, math.ceil(total_bytes / batch_bytes) + 1
    )[1:-1]
    bounds = sorted(
        {0, *np.searchsorted(end_offsets, split_offsets, "right").tolist(), len(texts)}
    )
    yield from (slice(start, stop) for start, stop in pairwise(bounds))
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Texts tokenized on ASCII whitespace and encoded as indices into the ``distinct`` words.

    Text ``i`` maps to ``codes[starts[i]:starts[i + 1]]``. Per-word results can be computed once
    per distinct word and then looked up by code.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Tokenize and dictionary-encode texts. Null or blank texts produce no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        )
