"""Per-account order views and named reports over a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators import orders, reports
from cartledger.plans import catalogue
from cartledger.sources.scratch import resolve_target
from cartledger.sources.warehouse import Warehouse


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's total, item count and refunded amount."""
    return orders.order_totals(Warehouse.read(spark, folder))


def item_refund_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's prorated share of its order's refunds and its net cost."""
    shares = orders.item_refund_shares(
        Warehouse.read(spark, folder), "item_id", "category"
    )
    return shares.select(
        "item_id", "order_key", "category", "total", "refunded_share", "net_cost"
    )


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross and net spend, order and item counts, average order value and refund rate."""
    return reports.totals(Warehouse.read(spark, folder))


def yearly_spend_vs_refund(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend and refunds by order year."""
    return reports.yearly_spend_vs_refund(Warehouse.read(spark, folder))


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend, order counts and item counts by month."""
    return reports.monthly_spend(Warehouse.read(spark, folder))


def category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by spend."""
    return reports.category_spend(Warehouse.read(spark, folder))


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend and item counts by day of the week."""
    return reports.day_of_week(Warehouse.read(spark, folder))


def hourly_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return item counts and spend by local hour."""
    return reports.hourly_items(Warehouse.read(spark, folder))


def late_night_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of items purchased between 22:00 and 04:00."""
    return reports.late_night_share(Warehouse.read(spark, folder))


def refund_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rank refund reasons by frequency."""
    return reports.refund_reasons(Warehouse.read(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rank payment methods by frequency."""
    return reports.payment_mix(Warehouse.read(spark, folder))


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count items by price band."""
    return reports.price_bands(Warehouse.read(spark, folder))


def top_spend_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten days with the highest spend."""
    return reports.top_spend_days(Warehouse.read(spark, folder))


def refund_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by estimated refund rate."""
    return reports.refund_rate_by_category(Warehouse.read(spark, folder))


def run_named_reports(
    spark: SparkSession, folder: str, target: str | None = None, name: str | None = None
) -> DataFrame:
    """Publish all reports, or only ``name``, across all accounts; return one unpivoted table."""
    target = resolve_target(spark, target, "reports")
    published = catalogue.publish_reports(Warehouse.read(spark, folder), target, name)
    return catalogue.unpivot_reports(published)
