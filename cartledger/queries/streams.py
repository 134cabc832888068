"""Streaming jobs. Each call processes new data since the last run on the same target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators.summaries import daily_categories
from cartledger.sources.scratch import resolve_target
from cartledger.sources.tables import read_rules, stream_table
from cartledger.streaming import arrivals, items, refunds


def stream_export_arrivals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load each export once both of its files are uploaded; return every account's status."""
    target = resolve_target(spark, target, "arrivals")
    return arrivals.ingest_export_arrivals(
        spark, folder, read_rules(spark, folder), target
    )


def stream_load_items(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append cleaned order lines to an item table; return its totals per day and category."""
    lines = stream_table(spark, folder, "order_history")
    rules = read_rules(spark, folder)
    return daily_categories(
        items.load_items(lines, rules, resolve_target(spark, target, "items"))
    )


def stream_refund_batches(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track the latest refund batch for each payout."""
    refund_log = stream_table(spark, folder, "refund_details")
    return refunds.track_refund_batches(
        refund_log, resolve_target(spark, target, "payouts")
    )


def stream_order_balances(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track each order's total and capped refunds."""
    lines = stream_table(spark, folder, "order_history")
    refund_log = stream_table(spark, folder, "refund_details")
    return refunds.track_order_balances(
        lines, refund_log, resolve_target(spark, target, "balances")
    )


def stream_monthly_spend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track monthly spend, order counts and item counts across all accounts."""
    item_stream = stream_table(spark, folder, "wh_items")
    return items.monthly_spend(item_stream, resolve_target(spark, target, "months"))


def stream_buying_streaks(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track each account's buying streaks and longest gap between purchases."""
    item_stream = stream_table(spark, folder, "wh_items")
    return items.buying_streaks(item_stream, resolve_target(spark, target, "streaks"))
