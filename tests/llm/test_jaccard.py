"""Tests that the filtered Jaccard join finds the same pairs and groups as an all-pairs search."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from cartledger.llm import jaccard, queries, queries_sql
from cartledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from cartledger.llm.shingles import build_ordered_sets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, run_sql


def build_shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(shingles, threshold_pct):
    return [
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]


def find_connected_components(doc_ids, edges):
    labels = {doc_id: doc_id for doc_id in doc_ids}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return labels


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates (original excluded), a chain of edits, shared passages and short texts."""
    rng = random.Random(1)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 100)
    chain = [generate_text(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    corpus = (
        [apply_random_edits(rng, original, rng.randint(2, 4)) for _ in range(120)]
        + chain
        + chain[:3]
    )
    corpus += [f"{generate_text(rng, rng.randint(8, 40))} {passage}" for _ in range(40)]
    corpus += [generate_text(rng, rng.randint(1, 40), "a") for _ in range(40)]
    corpus += ["One two", "one\tTWO ", "Ä b", "ä b", None, None, "", " "]
    rng.shuffle(corpus)
    return dict(enumerate(corpus))


@pytest.mark.parametrize("percent", [80, 55])
def test_groups_and_pairs_match_brute_force(spark, texts, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "_PARTNERS", 6)
    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    edges = find_similar_pairs(shingles, percent)
    docs = documents(spark, texts.items())
    join = JaccardJoin.of(docs, threshold=percent / 100, block_bytes=8000)
    expected_groups = Counter(
        (i, len(shingles[i]), label)
        for i, label in find_connected_components(shingles, edges).items()
    )
    assert (
        collect_row_counts(join.groups(), "doc_id", "n_shingles", "component_id")
        == expected_groups
    )

    class_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingles.items())
    }
    class_pairs = {
        tuple(sorted((class_ids[shingles[a]], class_ids[shingles[b]])))
        for a, b in edges
    }
    cross_class_pairs = {(left, right) for left, right in class_pairs if left != right}
    assert collect_row_counts(join.pairs(), "class_id", "other_class_id") == Counter(
        cross_class_pairs
    )

    degrees = Counter(node for edge in edges for node in edge)
    expected_counts = Counter(
        (i, class_ids[shingles[i]] if shingles[i] else i, degrees[i]) for i in shingles
    )
    assert (
        collect_row_counts(join.link_counts(), "doc_id", "class_id", "n_links")
        == expected_counts
    )


def test_only_duplicate_edge_case_rows_are_linked(spark):
    for rows in (EDGE_CASE_ROWS, []):
        counts_df = JaccardJoin.of(documents(spark, rows)).link_counts()
        assert collect_row_counts(counts_df, "doc_id", "n_links") == Counter(
            (i, int(i == 9006)) for i, _ in rows
        )


def test_deduplication_handles_edge_cases_ties_and_long_texts(spark):
    rng = random.Random(2)
    long_text = generate_text(random.Random(3), 100_000)
    unique_rows = [
        (1, "a b c d e f g h"),
        (3, "j k l m n o p"),
        (4, "j k l m n o p q"),
        (5, long_text),
    ]
    # Document 2 shares four of five shingles with document 1, exactly at the Jaccard threshold.
    duplicate_rows = [
        (2, "a b c d e f g h i"),
        (6, apply_random_edits(rng, long_text, 50)),
        (None, "j k l m n o p"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + EDGE_CASE_ROWS + unique_rows)
    )
    assert collect_row_counts(deduplicated_df, "*") == collect_row_counts(
        documents(spark, {*EDGE_CASE_ROWS, *unique_rows}), "*"
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_comparison_count_is_linear_for_near_duplicates(spark, monkeypatch):
    rng = random.Random(4)
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    original = generate_text(rng, 150)
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(2000)
    ]
    groups_df = JaccardJoin.of(documents(spark, enumerate(near_duplicates))).groups()
    assert collect_row_counts(groups_df, "component_id") == {(0,): 2000}
    assert sum(candidate_counts) < 3 * len(near_duplicates)


def test_texts_are_shuffled_once(spark, small_tables):
    docs = queries.read(spark, small_tables, "documents")
    sizes_df = build_ordered_sets(docs, 5, Fraction(4, 5), 3, 2**20).select("size")
    sizes_df.collect()
    assert "ReusedExchange" in sizes_df._jdf.queryExecution().executedPlan().toString()


def test_sample_documents_match_sql(spark, small_tables):
    expected = run_sql(small_tables, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, small_tables), expected)
