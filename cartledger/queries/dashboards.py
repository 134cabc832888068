"""Jobs that build dashboard data and pages from a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators.ranges.activity import Activity
from cartledger.operators.ranges.selection import Request
from cartledger.plans import dashboard_data, pages
from cartledger.plans.dashboards import (
    build_for_presets,
    build_for_requests,
    read_requests,
)
from cartledger.plans.rollups import publish_rollups
from cartledger.sources.filesystem import join_path
from cartledger.sources.scratch import resolve_target
from cartledger.sources.warehouse import Warehouse, known_categories


def export_dashboard_data(
    spark: SparkSession, folder: str, target: str | None = None, note: str = ""
) -> DataFrame:
    """Export each account's items and refunds as JSON, then read back and return the output."""
    _, items, refunds = Warehouse.read(spark, folder)
    target = resolve_target(spark, target, "dashboard_data")
    dashboard_data.export_dashboard_data(items, refunds, target, note)
    return dashboard_data.read_dashboard_data(spark, target)


def build_preset_dashboards(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all panels for each account's preset date ranges and return the summary metrics."""
    _, items, refunds = Warehouse.read(spark, folder)
    target = resolve_target(spark, target, "dashboards")
    return build_for_presets(Activity.of_accounts(items, refunds), target)


def build_requested_dashboards(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    request: Request | None = None,
) -> DataFrame:
    """Write all panels for each requested date range and return the summary metrics."""
    target = resolve_target(spark, target, "dashboards")
    return build_for_requests(*read_requests(spark, folder, request), target)


def build_warehouse_dashboard(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish rollups across all accounts and write a combined dashboard from them."""
    _, items, refunds = Warehouse.read(spark, folder)
    target = resolve_target(spark, target, "warehouse_dashboard")
    combined_activity = Activity.of_everyone(
        *publish_rollups(items, join_path(target, "rollups")), refunds
    )
    return build_for_presets(combined_activity, join_path(target, "panels")).drop(
        "account_id"
    )


def publish_dashboard_pages(
    spark: SparkSession, folder: str, target: str | None = None, note: str = ""
) -> DataFrame:
    """Write one self-contained HTML dashboard per account and return the list of pages."""
    _, items, refunds = Warehouse.read(spark, folder)
    target = resolve_target(spark, target, "pages")
    return pages.publish_pages(
        items, refunds, known_categories(spark, folder), target, note
    )
