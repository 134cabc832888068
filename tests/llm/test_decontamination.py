"""Tests that join-based decontamination flags the same words as a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest

from cartledger.llm import queries, queries_sql
from cartledger.llm.decontamination import drop_contaminated, find_contamination
from cartledger.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, run_sql, override_setting


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination_check(text, items):
    doc_words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        width = min(len(item_words), 13)
        ngrams = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(doc_words) - width + 1):
            if doc_words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
    return (
        len(doc_words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids - {None})),
        contaminated,
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*i, 0) for i in items], "item_id long, text string, words int"
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "10000000"])
def test_hits_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)
    passages = [generate_text(rng, length) for length in (3, 5, 6, 12, 13, 14, 40, 40)]
    passages += [" ".join(rng.choices("ab", k=30)), "x " * 20, "Twice", "ÄÖ_b"]
    items = [
        *enumerate(passages),
        (6, passages[7]),
        (6, passages[6]),
        (None, "without an id"),
    ]
    items += [(20, None), (21, "?!")]
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))} {apply_random_edits(rng, ' '.join(rng.sample(passages, 3)), n % 3)}"
        for n in range(120)
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(20)]
    texts += [passages[6].upper().replace(" ", ",\n"), "x " * 12, "äö b", "ÄÖ B"]
    rows = [
        *enumerate(texts),
        (999, f"{generate_text(rng, 50_000)} {passages[6]}"),
        *EDGE_CASE_ROWS,
    ]
    with override_setting(spark, BROADCAST_BYTES_SETTING, broadcast_bytes):
        actual = find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items)
        ).collect()

    def summarize(row):
        hit_positions = tuple(pos for span in row.spans for pos in range(*span))
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            hit_positions,
            tuple(row.item_ids),
            row.contaminated,
        )

    assert Counter(map(summarize, actual)) == Counter(
        (i, *reference_contamination_check(t, items)) for i, t in rows
    )


def test_drops_documents_at_five_percent_threshold(spark):
    clean_rows = [(1, "leak" + " a" * 20), *EDGE_CASE_ROWS]
    contaminated_rows = [(1, "leak" + " a" * 19), (None, "leak")]
    filtered_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        make_benchmark_df(spark, [(1, "leak")]),
    )
    assert collect_row_counts(filtered_df, "*") == collect_row_counts(
        documents(spark, clean_rows), "*"
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "leak")])
        ).collect()
        == []
    )
    contamination_df = find_contamination(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert collect_row_counts(contamination_df, "n_hit") == {(0,): len(EDGE_CASE_ROWS)}


def test_sample_documents_match_sql(spark, small_tables):
    expected = run_sql(small_tables, queries_sql.CONTAMINATION)
    assert_same_rows(queries.contamination(spark, small_tables), expected)
