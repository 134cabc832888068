"""ML entry points. Models train on data before a cutoff and can be evaluated on later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartledger.models import forecast, product_classifier, refund_risk, segments
from cartledger.sources.scratch import resolve_target
from cartledger.sources.tables import read_table
from cartledger.sources.warehouse import Warehouse

LABEL_CUTOFF = date(2026, 1, 1)
ORDER_CUTOFF = date(2025, 7, 1)
FORECAST_START = date(2026, 1, 1)


def cluster_shoppers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster accounts into six segments and publish each segment's size and feature means."""
    _, items, refunds = Warehouse.read(spark, folder)
    return segments.cluster_shoppers(
        items, refunds, resolve_target(spark, target, "segments")
    )


def learn_product_categories(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = LABEL_CUTOFF,
) -> DataFrame:
    """Classify every product name and publish the trained model and its holdout accuracy."""
    labels = read_table(spark, folder, "product_labels")
    lines = read_table(spark, folder, "order_history")
    target = resolve_target(spark, target, "classifier")
    return product_classifier.learn_product_categories(labels, lines, cutoff, target)


def predict_order_refunds(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = ORDER_CUTOFF,
) -> DataFrame:
    """Predict refund probability for orders from ``cutoff`` on and publish evaluation metrics."""
    _, items, refunds = Warehouse.read(spark, folder)
    target = resolve_target(spark, target, "refund_risk")
    return refund_risk.predict_order_refunds(items, refunds, cutoff, target)


def forecast_category_spend(
    spark: SparkSession, folder: str, first_month: date = FORECAST_START
) -> DataFrame:
    """Forecast six months of spend per category, alongside prior-year spend for those months."""
    return forecast.forecast_category_spend(
        Warehouse.read(spark, folder).items, first_month
    )
