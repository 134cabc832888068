"""Tests for fuzzy lexicon matching, context-aware toxicity scoring and model training."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartledger.llm import queries
from cartledger.llm.levenshtein import LexiconAutomaton
from cartledger.llm.lexicon import Lexicon
from cartledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)

WORDS = st.text("abc", min_size=1, max_size=6)
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def score(model, text):
    return model.score(*next(model.lexicon.search(pa.array([text]))))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=8), st.lists(WORDS, max_size=10)
)
def test_automaton_finds_closest_term_within_max_edits(lexicon, words):
    automaton = LexiconAutomaton(lexicon)
    for word in words:
        candidates = [
            (d, t)
            for t, max_edits in lexicon.items()
            if (d := edit_distance(word, t)) <= max_edits
        ]
        assert automaton.closest(word) == (
            min(candidates)[::-1] if candidates else None
        )


# The insults below are synthetic test data.
@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You idiot.", True),
        ("you are an idiiot", True),
        ("what a stup1d m0r0n!!", True),
        ("STUPYD,ｍｏｒｏｎ", True),
        ('"Fine," then, you idiot, "go"', True),
        ('She wrote "you stupid idiot" on the wall.', False),
        ("The word moron was once a medical term.", False),
        ("A pleasant day for you all.", False),
    ],
)
def test_flags_misspelled_insults_but_not_quotations(text, toxic):
    assert (score(ToxicityModel.of_terms(), text) >= 0.5) == toxic


def test_training_learns_toxic_terms_and_benign_near_matches(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 50) + (" grumbel zorvax" if i % 5 == 0 else " grumble")
        for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (None, 1),
        (9001, 0),
        (3, None),
        (777, 1),
    ]
    docs = documents(
        spark, [(i, text + " grumbe") for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    )
    model = train_toxicity_model(docs, spark.createDataFrame(labels * 2, LABEL_SCHEMA))
    assert score(model, "ba zorvax ko grumbel") > 0.5
    assert score(model, "ba zorvaks zorvox ko zorrvax") > 0.5
    assert score(model, "grumbe " * 20) < 0.1


def test_scores_edge_case_rows_and_detects_terms_at_end_of_long_text(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    long_text = generate_text(random.Random(2), 100_000) + " you stupid moron"
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, long_text)])
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    [flagged] = [row for row in rows if row.predicted]
    assert [hit[:2] for hit in flagged.hits] == [
        (100_001, "stupid"),
        (100_002, "moron"),
    ]
    assert collect_row_counts(drop_toxic(docs, model), "*") == collect_row_counts(
        documents(spark, EDGE_CASE_ROWS), "*"
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, large_tables):
    labels = queries.read(spark, large_tables, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = collect_row_counts(held_out_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        # The obfuscated spellings are synthetic test data.
        ("so stuuuuupid", ["stupid"]),
        ("an i.d.i.o.t! a M-0-R-0-N", ["idiot", "moron"]),
        ("sooo good in the U.S.S.R. and a.b.c.d", []),
        ("x" * 100_000 + " " + "a." * 100_000 + "bc", []),
    ],
    ids=["drawn out", "spelled out", "harmless", "very long"],
)
def test_matches_terms_with_repeated_or_separated_letters(text, terms):
    [(_, hits)] = Lexicon(["idiot", "moron", "stupid"]).search(pa.array([text]))
    assert [hit.term for hit in hits] == terms
