"""Panels with one set of metrics per range. Ranges with no activity report zeros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions import labels
from cartledger.functions.dates import DEFAULT_ZONE, days_spanned, month_number
from cartledger.functions.money import sum_counts, ratio_or_zero, to_cents
from cartledger.operators.frames import union_by_name
from cartledger.operators.order_lines import (
    CANCELLED,
    filter_valid_lines,
    parse_line_timestamps,
)
from cartledger.operators.ranges.activity import Activity, orders_new_since
from cartledger.operators.ranges.selection import Ranges


def kpis(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return spend, refunds, orders and their ratios. The monthly average includes empty months."""
    sums = _sum_by_range(ranges, activity.orders_and_refunded("items", "spend"))
    return sums.select(*ranges.keys_and_ends, *_kpi_columns())


def habits(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return shopping frequency, spend per day, and the weekend and late-night shares."""
    return _sum_by_range(ranges, activity.purchases).select(
        *ranges.keys, *_habit_columns()
    )


def shipping(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return the total shipping paid and the share of items with free shipping."""
    return _sum_by_range(ranges, activity.purchases).select(
        *ranges.keys, *_shipping_columns()
    )


def persona(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return the shopper's persona for each range with at least one item."""
    sums = _sum_by_range(
        ranges, activity.refunded("items", "late_items", "spend", "shop_days")
    )
    return sums.filter(F.col("items") > 0).select(*ranges.keys, *_persona_columns())


def overview(ranges: Ranges, activity: Activity) -> DataFrame:
    """Compute ``kpis``, ``habits``, ``shipping`` and ``persona`` in a single aggregation."""
    sums = _sum_by_range(ranges, activity.purchases, activity.orders_and_refunded())
    metrics = [
        *_kpi_columns(),
        *_habit_columns(),
        *_shipping_columns(),
        *_persona_columns(),
    ]
    return sums.select(*ranges.keys_and_ends, *metrics)


def kept_vs_refunded(ranges: Ranges, activity: Activity) -> DataFrame:
    """Split each range's gross spend into two rows: net spend and the refunded amount."""
    sums = _sum_by_range(ranges, activity.refunded("spend"))
    return split_by_outcome(sums.withColumnRenamed("spend", "gross"), ranges.keys)


def split_by_outcome(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the ``kept_vs_refunded`` rows from precomputed ``gross`` and ``refunded`` columns."""
    gross = F.col("gross")
    refunded = F.col("refunded")
    outcomes = F.create_map(
        F.lit("Kept"), to_cents(gross - refunded), F.lit("Refunded"), to_cents(refunded)
    )
    exploded = metrics.select(
        *keys, gross, F.explode(outcomes).alias("outcome", "amount")
    )
    return exploded.withColumn("pct", _percent("amount", of="gross")).drop("gross")


def streaks(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return the longest purchase streak and the longest interval between purchase days."""
    length = days_spanned(
        F.greatest("first_day", "date_from"), F.least("last_day", "date_to")
    )
    follows_gap = F.col("previous_day") >= F.col("date_from")
    gap = F.when(follows_gap, F.datediff("first_day", "previous_day")).when(
        length > 1, 1
    )
    runs = ranges.overlapping(activity.streaks).select(
        *ranges.keys, length.alias("streak"), gap.alias("gap")
    )
    defaults = ranges.frame.select(
        *ranges.keys, F.lit(0).alias("streak"), F.lit(0).alias("gap")
    )
    return (
        union_by_name(runs, defaults)
        .groupBy(*ranges.keys)
        .agg(F.max("streak").alias("longest_streak"), F.max("gap").alias("longest_gap"))
    )


def cancelled_items(
    requests: DataFrame, lines: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count cancelled raw lines per request, resolving missing date bounds from the valid lines."""
    cancelled = parse_line_timestamps(
        lines.filter(F.col("order_status") == CANCELLED), zone
    )
    daily = cancelled.groupBy("account_id", F.col("local_date").alias("day")).agg(
        F.count("*").alias("cancelled_items")
    )
    valid_lines = filter_valid_lines(lines, zone).withColumn("label", F.lit(0))
    return _sum_by_range(Ranges.requested(requests, valid_lines), daily)


def _sum_by_range(ranges: Ranges, *daily_tables: DataFrame) -> DataFrame:
    """Sum every measure of the daily tables into one row per range, using a single join."""
    daily = union_by_name(*daily_tables)
    group_cols = [name for name in daily.columns if name == "previous_day"]
    measures = [
        name for name in daily.columns if name not in ("account_id", "day", *group_cols)
    ]
    in_range = ranges.covered(daily, group_cols)
    if group_cols:
        in_range = in_range.withColumn("orders", orders_new_since(F.col("date_from")))
    grouped = union_by_name(in_range, ranges.frame).groupBy(*ranges.keys_and_ends)
    return grouped.agg(*(sum_counts(name).alias(name) for name in measures))


def _percent(part: str, of: str) -> Column:
    return ratio_or_zero(F.col(part) * 100, F.col(of))


def _kpi_columns() -> list[Column]:
    spend = F.col("spend")
    refunded = F.col("refunded")
    months = month_number("date_to") - month_number("date_from") + 1
    return [
        to_cents(spend).alias("gross"),
        to_cents(refunded).alias("refunded"),
        to_cents(spend - refunded).alias("net"),
        F.col("orders"),
        F.col("items"),
        F.col("refunded_orders"),
        _percent("refunded", of="spend").alias("refund_pct"),
        ratio_or_zero(spend, F.col("orders")).alias("avg_order_value"),
        ratio_or_zero(spend, months).alias("avg_per_month"),
    ]


def _habit_columns() -> list[Column]:
    span_days = days_spanned("date_from", "date_to")
    return [
        span_days.alias("span_days"),
        F.col("shop_days").cast("int").alias("shop_days"),
        ratio_or_zero(F.col("shop_days") * 100, span_days).alias("shop_day_pct"),
        ratio_or_zero(F.col("spend"), span_days).alias("spend_per_day"),
        _percent("weekend_spend", of="spend").alias("weekend_pct"),
        _percent("late_items", of="items").alias("late_night_pct"),
    ]


def _shipping_columns() -> list[Column]:
    return [
        to_cents(F.col("shipping")).alias("shipping_paid"),
        _percent("free_items", of="items").alias("free_shipping_pct"),
    ]


def _persona_columns() -> list[Column]:
    label = labels.persona(*map(F.col, ("items", "late_items", "spend", "refunded")))
    is_frequent = labels.is_frequent(
        F.col("shop_days"), days_spanned("date_from", "date_to")
    )
    return [
        F.when(F.col("items") > 0, label).alias("persona"),
        is_frequent.alias("frequent"),
    ]
