"""Queries for trends, cross-account comparisons, rollups and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators import home_zones, refund_patterns, summaries, trends
from cartledger.plans.rollups import publish_rollups, publish_sketches
from cartledger.sources.scratch import resolve_target
from cartledger.sources.tables import read_rules, read_staged_exports, read_table
from cartledger.sources.warehouse import Warehouse


def trailing_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing 12-month spend, order count and refund rate per account and month."""
    _, items, refunds = Warehouse.read(spark, folder)
    return trends.trailing_year(items, refunds)


def persona_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts by year-over-year persona transition."""
    _, items, refunds = Warehouse.read(spark, folder)
    return trends.persona_migration(items, refunds)


def segment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spend and refund metrics per customer segment and year."""
    accounts = read_table(spark, folder, "accounts")
    return trends.segment_scorecard(Warehouse.read(spark, folder), accounts)


def refund_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days from order to refund, by refund reason."""
    orders, _, refunds = Warehouse.read(spark, folder)
    return refund_patterns.refund_delays(orders, refunds)


def category_refunds_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate refund rates by order year and category directly from staged exports."""
    lines, refund_log = read_staged_exports(spark, folder)
    return refund_patterns.category_refunds(
        lines, refund_log, read_rules(spark, folder)
    )


def late_night_by_home_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compare late-night purchases in each account's home time zone and the default time zone."""
    lines = read_table(spark, folder, "order_history")
    return home_zones.late_night_by_home_zone(
        lines, read_table(spark, folder, "accounts")
    )


def daily_rollup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the ``daily`` and ``order_daily`` rollups and return ``daily``."""
    items = Warehouse.read(spark, folder).items
    return publish_rollups(items, resolve_target(spark, target, "rollups")).daily


def approx_distinct_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate distinct orders and shoppers per period."""
    items = Warehouse.read(spark, folder).items
    sketches = publish_sketches(items, resolve_target(spark, target, "sketches"))
    return summaries.distinct_estimates(sketches)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quantiles per category and year for comparison with the fixed price bands."""
    return summaries.price_quantiles(Warehouse.read(spark, folder).items)


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that each account for at least 0.1% of closed order lines."""
    return summaries.frequent_products(read_table(spark, folder, "order_history"))
