"""Tests that text statistics match a reference and that the MCD fit is robust to outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartledger.llm import queries
from cartledger.llm.mcd import McdEstimator, chi_square_quantile
from cartledger.llm.quality import evaluate_quality, compute_text_statistics
from cartledger.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)
from tests.support import override_setting

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "a\n", "\n", "😀#\t", " \r\n", "\xa0", "<|"]
    texts = [
        "".join(rng.choices(parts[: rng.randint(1, 8)], k=n % 70)) for n in range(300)
    ]
    texts += [
        generate_text(rng, 50_000) * 2,
        "a b c d e " + generate_text(rng, 40) + " a b c d e",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in rows
    )
    assert (
        collect_row_counts(
            compute_text_statistics(documents(spark, rows)),
            "doc_id",
            *STATISTIC_COLUMNS,
        )
        == expected
    )


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_mcd_recovers_stratum_parameters_with_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    centres = {"one": (0, 0), "other": (50, -20)}
    rows = []
    for stratum, centre in centres.items():
        inliers = rng.multivariate_normal(centre, covariance, 4000)
        # These outliers look normal in each column and are only detectable from the correlation.
        outliers = rng.normal(np.add(centre, (1.8, -1.8)), 0.3, (1000, 2))
        rows += [(stratum, *point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = spark.createDataFrame(rows, "stratum string, x double, y double")
    for fit in (
        McdEstimator({"x": 0.001, "y": 0.001}).fit(points_df, F.broadcast).collect()
    ):
        assert fit.centre == pytest.approx(centres[fit.stratum], abs=0.1)
        estimated_covariance = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
        assert estimated_covariance == pytest.approx(covariance, abs=0.15)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_quality_is_evaluated_per_source(spark, broadcast_bytes):
    rng = random.Random(2)

    def generate_markup():
        return generate_text(rng, 100).replace(" ", "** ")

    rows = [(i, generate_text(rng, 100), "en", None) for i in range(200)]
    rows += [(i, generate_markup(), "en", "wiki") for i in range(200, 260)]
    rows += [
        (300, generate_markup(), "en", None),
        (301, generate_markup(), "en", "tiny"),
        (302, generate_markup()),
    ]
    rows += [
        (303, generate_text(rng, 100), "en", "tiny"),
        *[(304, generate_text(rng, 100))] * 2,
        *EDGE_CASE_ROWS,
    ]
    with override_setting(spark, BROADCAST_BYTES_SETTING, broadcast_bytes):
        scored_rows = evaluate_quality(documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows)
    assert sorted(row.doc_id for row in scored_rows if row.kept) == [
        *range(260),
        303,
        304,
        304,
    ]
    assert all((row.distance is None) == row.base_failed for row in scored_rows)


def test_empty_table_and_single_document(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert (
        evaluate_quality(documents(spark, [(1, generate_text(random.Random(3), 20))]))
        .first()
        .kept
    )


def test_predictions_agree_with_quality_labels(spark, small_tables):
    labels_df = queries.read(spark, small_tables, "labels")
    scored_df = queries.quality_verdicts(spark, small_tables).filter("not base_failed")
    confusion_matrix = collect_row_counts(
        scored_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0
