"""Tests for language identification on held-out documents, including closely related languages."""

import random

import pytest
from pyspark.sql import functions as F

from cartledger.llm import queries
from cartledger.llm.language import identify_languages, train_language_model
from cartledger.llm.training import sample_per_label
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)

# Synthetic languages. The first two differ by only one syllable.
SYLLABLES = {
    "es": "la de que ra mo ta ción",
    "pt": "la de que ra mo ta ção",
    "de": "sch ein ung ver keit",
    "xx": "да по ни ст ов",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    return train_language_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (9100, "123", "digits")])
    )


def test_predicts_family_then_language(model):
    langs_by_family = {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    }
    assert langs_by_family == {
        "romance": ["es", "pt"],
        "germanic": ["de"],
        "xx": ["xx"],
    }
    for lang, syllables in SYLLABLES.items():
        family, predicted, score = model.predict(
            generate_text(random.Random(2), 40, syllables)
        )
        assert (
            predicted == lang and lang in langs_by_family[family] and 0.5 < score <= 1
        )


def test_prediction_considers_entire_long_text(model):
    rng = random.Random(3)
    text = (
        generate_text(rng, 2_000, SYLLABLES["de"])
        + (" " + generate_text(rng, 2_000, SYLLABLES["xx"])) * 200
    )
    assert model.predict(text)[1] == "xx"


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "only one", "en")], "en")]
)
def test_handles_insufficient_training_data(spark, rows, expected):
    model = train_language_model(documents(spark, rows))
    assert model.predict("some text")[1] == expected


def test_sample_size_is_capped_per_label(spark):
    docs = documents(
        spark, [(i, "text", "big" if i > 2 else "small") for i in range(500)] * 2
    )
    sample_df, counts = sample_per_label(
        docs, docs.select("doc_id", F.col("lang").alias("label")), 10
    )
    assert counts == {"big": 994, "small": 6}
    assert collect_row_counts(sample_df, "label") == {("big",): 5, ("small",): 3}


def test_held_out_accuracy(spark, small_tables):
    ground_truth_df = queries.read(spark, small_tables, "documents")
    held_out_df = (
        queries.languages(spark, small_tables)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)
