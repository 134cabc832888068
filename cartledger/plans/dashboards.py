"""Compute and publish every dashboard panel for every date range."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.operators.ranges import breakdowns, figures, series
from cartledger.operators.ranges.activity import Activity
from cartledger.operators.ranges.selection import Ranges, Request
from cartledger.sources.scratch import scratch_scope
from cartledger.sources.tables import read_table, write_table, write_tables
from cartledger.sources.versions import new_version
from cartledger.sources.warehouse import Warehouse

PANELS = {
    "overview": figures.overview,
    "streaks": figures.streaks,
    "monthly_trend": series.monthly_trend,
    "spent_vs_refunded": series.spent_vs_refunded,
    "category_trend": series.category_trend,
    "peaks": series.peaks,
    "category_spend": breakdowns.category_spend,
    "payment_mix": breakdowns.payment_mix,
    "refund_reasons": breakdowns.refund_reasons,
    "price_bands": breakdowns.price_bands,
    "weekday_rhythm": breakdowns.weekday_rhythm,
    "hourly_rhythm": breakdowns.hourly_rhythm,
}

HEADLINE_FIGURES = (
    "gross",
    "refunded",
    "net",
    "orders",
    "items",
    "refund_pct",
    "late_night_pct",
    "shop_day_pct",
    "longest_streak",
    "longest_gap",
    "busiest_day",
    "best_month",
    "persona",
    "free_shipping_pct",
    "top_category",
    "top_payment",
)


def build_dashboards(ranges: Ranges, activity: Activity, target: str) -> DataFrame:
    """Replace the panels at ``target``, one table each, and return the ``headline`` table.

    Pass an ``activity`` with materialised days and orders, so that no panel rescans the items.
    """
    spark = ranges.frame.sparkSession
    with new_version(spark, target) as folder:
        ranges = replace(ranges, frame=write_table(ranges.frame, folder, "ranges"))
        panels = {
            name: build_panel(ranges, activity) for name, build_panel in PANELS.items()
        }
        panel_tables = write_tables(spark, folder, panels)
        derived_tables = {
            "kept_vs_refunded": figures.split_by_outcome(
                panel_tables["overview"], ranges.keys
            ),
            "headline": _build_headline(ranges, panel_tables),
        }
        return write_tables(spark, folder, derived_tables)["headline"]


def build_for_presets(activity: Activity, target: str) -> DataFrame:
    """Run ``build_dashboards`` for every account's preset ranges, in two passes over the items."""
    with scratch_scope():
        materialised = (
            activity.with_stored_days().with_stored_orders().with_stored_order_sums()
        )
        purchase_days = materialised.purchases.withColumnRenamed("day", "local_date")
        presets = Ranges.presets(purchase_days).balanced_for(materialised.daily_rows())
        return build_dashboards(presets, materialised, target)


def build_for_requests(
    requests: DataFrame, activity: Activity, target: str
) -> DataFrame:
    """Run ``build_dashboards`` for the requested ranges, in two passes over the items."""
    with scratch_scope():
        materialised = (
            activity.for_requests(requests).with_stored_days().with_stored_orders()
        )
        return build_dashboards(
            Ranges.requested(requests, materialised.daily_rows()), materialised, target
        )


def read_requests(
    spark: SparkSession, folder: str, request: Request | None = None
) -> tuple[DataFrame, Activity]:
    """Return a folder's requests and activity, or only ``request`` and its account's activity."""
    _, items, refunds = Warehouse.read(
        spark, folder, request.account_id if request else None
    )
    requests = (
        request.as_table(spark)
        if request
        else read_table(spark, folder, "range_requests")
    )
    return requests, Activity.of_accounts(items, refunds)


def _build_headline(ranges: Ranges, panels: Mapping[str, DataFrame]) -> DataFrame:
    join_keys = list(ranges.keys)

    def get_top_label(panel: str, label: str) -> DataFrame:
        top_rows = panels[panel].filter(F.col("row_no") == 1)
        return top_rows.select(*join_keys, F.col(label).alias(f"top_{label}"))

    return (
        panels["overview"]
        .join(panels["streaks"], join_keys)
        .join(panels["peaks"], join_keys)
        .join(get_top_label("category_spend", "category"), join_keys, "left")
        .join(get_top_label("payment_mix", "payment"), join_keys, "left")
        .select(*ranges.keys_and_ends, *HEADLINE_FIGURES)
    )
