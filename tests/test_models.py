"""Test the ML models for holdout quality, data leakage and handling of insufficient data."""

from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartledger.models import forecast, product_classifier, refund_risk, segments
from cartledger.queries import learning
from cartledger.queries.learning import FORECAST_START, LABEL_CUTOFF, ORDER_CUTOFF
from cartledger.sources.tables import read_table
from cartledger.sources.versions import current_version
from cartledger.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    frame,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "query",
    [
        learning.cluster_shoppers,
        learning.learn_product_categories,
        learning.predict_order_refunds,
        learning.forecast_category_spend,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


def test_segments_have_low_within_cluster_variance(spark, large_tables, target):
    shoppers = learning.cluster_shoppers(spark, large_tables, target)

    features_sql = """
        SELECT account_id,
            greatest(0, least(100, coalesce(100 * any_value(refunded) / nullif(sum(total), 0), 0)))
                ::DOUBLE AS refund_pct,
            100 * avg((local_hour NOT BETWEEN 4 AND 21)::INT) AS late_night_pct,
            100 * count(DISTINCT local_date) / (max(local_date) - min(local_date) + 1)
                AS shop_day_pct
        FROM wh_items
        LEFT JOIN (SELECT account_id, sum(amount) AS refunded FROM wh_refunds GROUP BY ALL)
            USING (account_id)
        GROUP BY ALL"""
    assert_same_rows(shoppers.drop("cluster_no"), run_sql(large_tables, features_sql))
    shoppers_pdf = shoppers.toArrow().to_pandas()
    features = shoppers_pdf[list(segments.MEASURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(shoppers_pdf["cluster_no"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        squared_distances[shoppers_pdf.index, shoppers_pdf["cluster_no"]].sum()
        <= 0.4 * features.size
    )
    assert (
        np.mean(squared_distances.argmin(axis=1) == shoppers_pdf["cluster_no"]) >= 0.95
    )
    profiles = read_rows(current_version(spark, target), "segments")
    cluster_sizes = {row["cluster_no"]: row["accounts"] for row in profiles}
    assert cluster_sizes == shoppers_pdf["cluster_no"].value_counts().to_dict()


@pytest.mark.parametrize("accounts", [1, 9])
def test_identical_shoppers_share_a_segment(spark, accounts):
    features = spark.range(accounts).withColumns(
        dict.fromkeys(segments.MEASURES, F.lit(5.0))
    )
    assert (
        collect_sorted_tuples(segments.assign_segments(features), "cluster_no")
        == [(0,)] * accounts
    )


@pytest.mark.parametrize(
    ("tables", "least"), [("small_tables", 0.8), ("large_tables", 0.9)]
)
def test_classifier_accuracy_on_held_out_products(
    spark, request, target, tables, least
):
    data_dir = request.getfixturevalue(tables)
    result = learning.learn_product_categories(spark, data_dir, target)

    labels = read_rows(data_dir, "product_labels")
    lines = read_rows(data_dir, "order_history")
    result_rows = collect_sorted_tuples(result)
    assert [row[0] for row in result_rows] == sorted(
        {r["product_name"] for r in labels + lines} - {None}
    )
    assert all(0 <= confidence <= 1 for _, _, confidence in result_rows)
    predicted = {name: category for name, category, _ in result_rows}
    is_correct = [
        predicted[row["product_name"]] == row["category"]
        for row in labels
        if row["labeled_on"] >= LABEL_CUTOFF
        and None not in (row["product_name"], row["category"])
    ]
    assert np.mean(is_correct) >= least
    assert read_rows(current_version(spark, target), "quality") == [
        {"held_out": len(is_correct), "accuracy": pytest.approx(np.mean(is_correct))}
    ]
    reloaded_model = product_classifier.load_model(spark, target)
    reloaded_predictions = product_classifier.predict(
        reloaded_model, result.select("product_name")
    )
    assert_same_rows(
        reloaded_predictions.withColumnRenamed("predicted", "category"), result
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_tables, target):
    labels = read_table(spark, awkward_tables, "product_labels")
    lines = read_table(spark, awkward_tables, "order_history")
    category = F.when(F.col("labeled_on") < LABEL_CUTOFF, F.col("category")).otherwise(
        "Leak"
    )
    altered_labels = labels.withColumn("category", category)
    result = product_classifier.learn_product_categories(
        altered_labels, lines, LABEL_CUTOFF, target
    )
    assert_same_rows(result, learning.learn_product_categories(spark, awkward_tables))


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], "Other"), ([{"product_name": "7", "category": "Only"}], "Only")],
)
def test_classifier_with_fewer_than_two_classes(spark, examples, expected):
    model = product_classifier.train(frame(spark, "product_labels", examples))
    products = frame(
        spark, "order_history", [{"product_name": "Kite"}, {"product_name": ""}]
    )
    assert (
        collect_sorted_tuples(product_classifier.predict(model, products), "predicted")
        == [(expected,)] * 2
    )


def test_refund_risk_auc_and_calibration_on_held_out_orders(
    spark, small_tables, target
):
    scores = learning.predict_order_refunds(spark, small_tables, target)

    held_out_orders_sql = f"""
        SELECT order_key, min(local_date) AS order_date, sum(total)::DECIMAL(18,2) AS order_total
        FROM wh_items GROUP BY ALL HAVING order_date >= '{ORDER_CUTOFF}'"""
    assert_same_rows(
        scores.drop("refund_probability"), run_sql(small_tables, held_out_orders_sql)
    )
    scores_pdf = scores.toArrow().to_pandas()
    refunds = read_rows(small_tables, "wh_refunds")
    is_refunded = scores_pdf["order_key"].isin(
        [refund["order_key"] for refund in refunds]
    )
    probabilities = scores_pdf["refund_probability"]
    margins = np.subtract.outer(
        probabilities[is_refunded].to_numpy(), probabilities[~is_refunded].to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert probabilities.between(0, 1).all()
    assert auc >= 0.7
    assert abs(probabilities.mean() - is_refunded.mean()) <= 0.06
    [metrics] = read_rows(current_version(spark, target), "quality")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_post_cutoff_refunds_do_not_leak_into_risk_scores(
    spark, awkward_tables, target
):
    cutoff = date(2023, 1, 1)
    _, items, refunds = Warehouse.read(spark, awkward_tables)
    training_items = items.where(F.col("local_date") < cutoff)
    training_refunds = refunds.where(F.col("refund_date") < cutoff).join(
        training_items, "order_key", "semi"
    )
    scores = refund_risk.predict_order_refunds(items, training_refunds, cutoff, target)
    assert scores.select("refund_probability").distinct().count() > 1
    assert_same_rows(
        scores, refund_risk.predict_order_refunds(items, refunds, cutoff, target)
    )


def test_refund_risk_without_training_data(spark, awkward_tables):
    scores = learning.predict_order_refunds(
        spark, awkward_tables, cutoff=date(2000, 1, 1)
    )
    assert set(collect_sorted_tuples(scores, "refund_probability")) == {(0.5,)}


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_tables):
    result = learning.forecast_category_spend(spark, large_tables)

    sql = "SELECT category, strftime(local_date, '%Y-%m'), sum(total) FROM wh_items GROUP BY ALL"
    rows = zip(*run_sql(large_tables, sql).to_pydict().values())
    spend = {(category, month): total for category, month, total in rows}
    active_months = pd.Series(
        [category for category, month in spend if month < "2026"]
    ).value_counts()
    result_rows = collect_sorted_tuples(result)
    months = [f"2026-0{month}" for month in range(1, 7)]
    assert [row[:2] for row in result_rows] == sorted(
        product(active_months[active_months >= 12].index, months)
    )
    naive_error = forecast_error = 0
    for category, month, last_year, predicted in result_rows:
        assert last_year == spend.get((category, month.replace("2026", "2025")), 0)
        naive_error += abs(last_year - spend.get((category, month), 0))
        forecast_error += abs(predicted - float(spend.get((category, month), 0)))
    assert forecast_error < naive_error
    training_items = Warehouse.read(spark, large_tables).items.where(
        F.col("local_date") < FORECAST_START
    )
    assert_same_rows(
        forecast.forecast_category_spend(training_items, FORECAST_START), result
    )


def test_forecast_with_constant_short_and_negative_histories(spark):
    histories = {"Steady": (18, "10"), "Credits": (12, "-10"), "Too new": (11, "10")}
    month_starts = pd.date_range(end="2025-12-01", periods=18, freq="MS").date
    rows = [
        {"category": category, "local_date": month_start, "total": Decimal(total)}
        for category, (num_months, total) in histories.items()
        for month_start in month_starts[-num_months:]
    ]
    result = forecast.forecast_category_spend(
        frame(spark, "wh_items", rows), FORECAST_START
    )
    expected = [("Credits", 0.0)] * 6 + [("Steady", pytest.approx(10))] * 6
    assert collect_sorted_tuples(result, "category", "forecast") == expected
