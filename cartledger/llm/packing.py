"""Pack documents into fixed-length training sequences with balanced compute cost."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cartledger.llm.batches import balanced_slices, prepare_workers
from cartledger.llm.corpus import sanitize_text
from cartledger.llm.tokenizer import TOKEN_ID_DTYPE, MemoizedTokenizer, Tokenizer

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "cost": pa.float64(),
        "token_ids": pa.binary(),
    }
)
_SEQUENCES_PER_PARTITION = 2**33
_BATCH_BYTES = 8 * 2**20


class Piece(NamedTuple):
    """A contiguous token span from the document at index ``document`` in a pool."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class PackingConfig:
    """Settings and cost model for sequence packing.

    A piece of n tokens costs ``n + n * n / attention_tokens``. Dense layers are linear, attention
    (masked at document boundaries) is quadratic, and the two are equal at ``attention_tokens``.
    ``slack`` is the fraction of capacity reserved for padding, which avoids filling small gaps with
    tiny fragments. Balancing runs on pools of ``pool_tokens`` tokens to bound task memory.
    """

    sequence_tokens: int = 2048
    attention_tokens: int = 12_288
    slack: float = 0.002
    pool_tokens: int = 2**23

    def cost(self, length: int) -> float:
        """Estimate the compute cost of one piece."""
        return length + length * length / self.attention_tokens

    def arrange(self, doc_lengths: Sequence[int]) -> list[list[Piece]]:
        """Assign documents to sequences by length. Long documents fill whole sequences first."""
        capacity = self.sequence_tokens
        pieces = [
            Piece(doc_index, start, min(capacity, length - start))
            for doc_index, length in enumerate(doc_lengths)
            for start in range(0, length, capacity)
        ]
        full_sequences = [[piece] for piece in pieces if piece.length == capacity]
        return full_sequences + self._balance(
            [piece for piece in pieces if piece.length < capacity]
        )

    def _balance(self, pieces: list[Piece]) -> list[list[Piece]]:
        """Assign each piece, longest first, to the lowest-cost sequence with enough capacity.

        Other sequences stay in a second heap until the pieces are short enough to fit.
        """
        min_sequences = sum(piece.length for piece in pieces) / self.sequence_tokens
        sequences: list[list[Piece]] = [
            [] for _ in range(math.ceil(min_sequences * (1 + self.slack)))
        ]
        cost_heap = [
            (0.0, seq_index, self.sequence_tokens)
            for seq_index in range(len(sequences))
        ]
        capacity_heap, unassigned = [], []
        for piece in sorted(pieces, key=lambda piece: -piece.length):
            while capacity_heap and -capacity_heap[0][0] >= piece.length:
                heapq.heappush(cost_heap, heapq.heappop(capacity_heap)[1])
            if not cost_heap:
                unassigned.append(piece)
                continue
            self._place(piece, heapq.heappop(cost_heap), sequences, capacity_heap)
        capacity_heap = sorted(
            [*capacity_heap, *((-state[2], state) for state in cost_heap)]
        )
        # Split pieces that did not fit across the sequences with the most remaining capacity.
        for doc_index, start, length in unassigned:
            while length:
                state = heapq.heappop(capacity_heap)[1]
                fragment = Piece(doc_index, start, min(length, state[2]))
                self._place(fragment, state, sequences, capacity_heap)
                start = start + fragment.length
                length = length - fragment.length
        return [sequence for sequence in sequences if sequence]

    def _place(
        self, piece: Piece, state: tuple, sequences: list, capacity_heap: list
    ) -> None:
        cost, seq_index, remaining = state
        sequences[seq_index].append(piece)
        remaining -= piece.length
        heapq.heappush(
            capacity_heap,
            (-remaining, (cost + self.cost(piece.length), seq_index, remaining)),
        )


def pack_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and pack the tokens into cost-balanced sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, ``cost``, and ``token_ids`` as
    little-endian 32-bit integers.

    No shuffle is needed. Each partition packs pools of its own documents, sorted so that task
    retries are deterministic, and assigns sequence ids from its own range. Pieces of the same
    sequence are emitted consecutively.

    A null or empty text yields only ``eos_id``. Every row is packed, including those with null or
    duplicate ids; pieces of equal length are assigned in id order. Empty input produces no pieces.
    Other columns are ignored.
    """
    prepare_workers(docs_df.sparkSession)
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(
        MemoizedTokenizer(tokenizer)
    )
    eos_bytes = eos_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for chunk in balanced_slices(batch["text"], _BATCH_BYTES):
                encoded = broadcast_tokenizer.value.encode(batch["text"][chunk])
                for doc_id, ids in zip(batch["doc_id"][chunk].to_pylist(), encoded):
                    yield doc_id, ids.as_py() + eos_bytes

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_seq_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for pool in _iter_pools(tokenize_batches(batches), config.pool_tokens):
            sequences = config.arrange(
                [len(ids) // TOKEN_ID_DTYPE.itemsize for _, ids in pool]
            )
            batch_size = max(
                _BATCH_BYTES // (config.sequence_tokens * TOKEN_ID_DTYPE.itemsize), 1
            )
            for start in range(0, len(sequences), batch_size):
                yield _to_record_batch(
                    pool,
                    sequences[start : start + batch_size],
                    first_seq_id + start,
                    config,
                )
            first_seq_id += len(sequences)
            pool.clear()

    texts_df = docs_df.select(
        docs_df["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def _iter_pools(
    documents: Iterable[tuple[int, bytes]], pool_tokens: int
) -> Iterator[list]:
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        n_tokens += len(document[1]) // TOKEN_ID_DTYPE.itemsize
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _to_record_batch(
    pool: list[tuple[int, bytes]],
    sequences: list[list[Piece]],
    first_seq_id: int,
    config: PackingConfig,
) -> pa.RecordBatch:
    rows, itemsize = [], TOKEN_ID_DTYPE.itemsize
    for sequence_id, sequence in enumerate(sequences, first_seq_id):
        offset = 0
        for doc_index, start, length in sequence:
            doc_id, ids = pool[doc_index]
            metadata = (
                doc_id,
                start,
                length,
                len(ids) // itemsize,
                sequence_id,
                offset,
            )
            piece_bytes = ids[start * itemsize : (start + length) * itemsize]
            rows.append((*metadata, config.cost(length), piece_bytes))
            offset += length
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_PIECES_SCHEMA
    )
