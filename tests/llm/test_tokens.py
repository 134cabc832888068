"""Tests that token counts and packing match the reference tokenizers run on unsegmented texts."""

import random
import zlib
from collections import Counter, defaultdict
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cartledger.llm import queries
from cartledger.llm.batches import balanced_slices
from cartledger.llm.packing import PackingConfig, Piece, pack_documents
from cartledger.llm.token_counts import count_tokens
from cartledger.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    MemoizedTokenizer,
    Tokenizer,
    resolve_vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)
from tests.support import read_rows

TOKENIZER_FILES = ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0▁_.'1\u0301Σİ東😀"]
FRAGMENTS += ["  ", " a ", "the", "Ab,", "'s", "<s>", "<|endoftext|>"]
LONG_ROWS = [
    (1, generate_text(random.Random(1), 60_000)),
    (2, "x" * 30_000),
    (3, "東京" * 5_000),
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_vocabulary_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(resolve_vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_segmentation_and_memoization_preserve_token_ids(name):
    reference_encode = load_reference_encoder(name)
    tokenizer = Tokenizer.read(resolve_vocabulary_path(name), segment_chars=1)
    memoized_tokenizer = MemoizedTokenizer(tokenizer, memo_bytes=4096)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
        )
    )
    def check(texts):
        expected = [reference_encode(text) for text in texts]
        column = pa.array(texts, pa.string())
        assert tokenizer.lengths(column, batch_bytes=16).tolist() == list(
            map(len, expected)
        )
        encoded = memoized_tokenizer.encode(column).to_pylist()
        assert [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded
        ] == expected

    check()


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 100] + ["x"] * 200)
    assert [*balanced_slices(texts, 100)] == [
        slice(0, 1),
        slice(1, 101),
        slice(101, 201),
    ]
    assert [*balanced_slices(pa.array(["", ""]))] == [slice(0, 2)]


def test_token_counts_for_edge_case_and_long_rows(spark):
    rows = EDGE_CASE_ROWS + LONG_ROWS
    reference_encode = load_reference_encoder(queries.COUNTING_VOCABULARY)
    tokenizer = Tokenizer.read(resolve_vocabulary_path(queries.COUNTING_VOCABULARY))
    counts_df = count_tokens(documents(spark, rows), tokenizer)
    expected = Counter(
        (i, len((t or "").encode()), len(reference_encode(t or ""))) for i, t in rows
    )
    assert collect_row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_token_counts_for_sample_documents(spark, small_tables):
    reference_encode = load_reference_encoder(queries.COUNTING_VOCABULARY)
    rows = read_rows(small_tables, "documents")
    lengths = {row["doc_id"]: len(reference_encode(row["text"])) for row in rows}
    actual = collect_row_counts(
        queries.token_counts(spark, small_tables), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter((doc_id, n, n > 4096) for doc_id, n in lengths.items())


def reference_pack_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packed_sample_documents_round_trip_with_little_padding(spark, small_tables):
    reference_encode = load_reference_encoder(queries.PACKING_VOCABULARY)
    tokens_by_doc = {
        row["doc_id"]: reference_encode(row["text"]) + [1]
        for row in read_rows(small_tables, "documents")
    }
    pieces = queries.packed_pieces(spark, small_tables).collect()
    packed_lengths = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        packed_lengths[piece.doc_id] += piece.length
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids, TOKEN_ID_DTYPE).tobytes()
        )
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(reference_pack_sequences(pieces, 2048)) > 0.99 * 2048


def test_packing_preserves_tokens_for_edge_case_and_long_rows(spark):
    rows = EDGE_CASE_ROWS + LONG_ROWS
    reference_encode = load_reference_encoder(queries.PACKING_VOCABULARY)
    tokenizer = Tokenizer.read(resolve_vocabulary_path(queries.PACKING_VOCABULARY))
    config = PackingConfig(sequence_tokens=64, pool_tokens=500)
    pieces = pack_documents(documents(spark, rows), tokenizer, 1, config).collect()
    reference_pack_sequences(pieces, 64)
    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE).tolist(), piece.start
        )
    )
    assert packed_tokens == Counter(
        (i, *tok) for i, t in rows for tok in enumerate(reference_encode(t or "") + [1])
    )
    assert pack_documents(documents(spark, []), tokenizer, 1).collect() == []


def test_assigns_piece_to_sequence_by_cost_not_length():
    # The first sequence (6 tokens, one piece) costs 42; the second (7 tokens, two pieces) costs 32.
    sequences = PackingConfig(sequence_tokens=10, attention_tokens=1).arrange(
        [6, 4, 3, 2]
    )
    assert [[piece.length for piece in sequence] for sequence in sequences] == [
        [6],
        [4, 3, 2],
    ]


def test_splits_piece_when_no_sequence_has_enough_capacity():
    sequences = PackingConfig(sequence_tokens=10).arrange([6, 6, 6])
    assert sequences == [
        [Piece(0, 0, 6), Piece(2, 0, 4)],
        [Piece(1, 0, 6), Piece(2, 4, 2)],
    ]


def test_sequence_costs_are_balanced():
    rng = random.Random(2)
    config = PackingConfig(attention_tokens=2048)
    sequences = config.arrange([rng.randint(1, 900) for _ in range(3000)])
    costs = [
        sum(config.cost(piece.length) for piece in sequence) for sequence in sequences
    ]
    assert pstdev(costs) < 0.02 * np.mean(costs)
