"""Time series panels for date ranges. Periods without activity are zero-filled."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartledger.functions.dates import (
    month_from_number,
    month_label,
    month_number,
    month_start,
    year_label,
)
from cartledger.functions.money import sum_counts, money_sum, to_cents
from cartledger.operators.frames import add_row_number, union_by_name
from cartledger.operators.ranges.activity import Activity, orders_new_since
from cartledger.operators.ranges.selection import Ranges

TRENDING_CATEGORIES = 6

# Stays far below half a cent when multiplied by any day or month number.
_TIE_BREAK_EPSILON = Decimal("0.0000000001")


def monthly_trend(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return spend and distinct order count for every month that overlaps the range."""
    daily = activity.orders("spend")
    new_orders = orders_new_since(F.greatest("date_from", month_start("day")))
    by_month = _group_by_month(ranges, ranges.covered(daily, by=["previous_day"]))
    trend = by_month.agg(
        money_sum("spend").alias("spend"), sum_counts(new_orders).alias("orders")
    )
    return trend.withColumn("month", month_label(month_from_number(F.col("month"))))


def peaks(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return the purchase day and the month with the highest spend, taking the earliest on ties.

    Empty months count as 0, so they rank above a month that contains only credits.
    """
    daily = _daily_spend(activity).withColumn(
        "best_day", _tie_break_score(F.unix_date("day"))
    )
    range_rows = ranges.covered(
        daily, merge=lambda m: F.max(m) if m == "best_day" else F.sum(m)
    )
    monthly = _group_by_month(ranges, range_rows).agg(
        money_sum("spend").alias("spend"), F.max("best_day").alias("best_day")
    )
    max_day_score = F.max("best_day")
    max_month_score = F.max(_tie_break_score(F.col("month")))
    return monthly.groupBy(*ranges.keys).agg(
        F.date_from_unix_date(_period_from_score(max_day_score)).alias("busiest_day"),
        to_cents(F.coalesce(max_day_score, F.lit(0))).alias("busiest_day_spend"),
        month_label(month_from_number(_period_from_score(max_month_score))).alias(
            "best_month"
        ),
        to_cents(max_month_score).alias("best_month_spend"),
    )


def spent_vs_refunded(ranges: Ranges, activity: Activity) -> DataFrame:
    """Sum spend and refunds by year if the range crosses a year boundary, otherwise by month."""
    daily = activity.refunded("spend").drop("refunded_orders")
    range_rows = ranges.covered(daily).withColumn("bucket", _bucket_of("day"))
    bucket_spine = ranges.frame.withColumn("bucket", F.explode(_buckets()))
    totals = (
        union_by_name(range_rows, bucket_spine)
        .groupBy(*ranges.keys_and_ends, "bucket")
        .agg(money_sum("spend").alias("spent"), money_sum("refunded").alias("refunded"))
    )
    return totals.select(*ranges.keys, _bucket_label(), "spent", "refunded")


def category_trend(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return spend per time bucket for each range's top six categories by total spend."""
    daily = activity.purchases_by("category").drop("items")
    bucket_spend = (
        ranges.covered(daily, by=["category"])
        .groupBy(*ranges.keys_and_ends, "category", _bucket_of("day").alias("bucket"))
        .agg(money_sum("spend").alias("spend"))
    )
    # A series has one entry per year, or at most twelve months, so it is safe to collect as a map.
    categories = bucket_spend.groupBy(*ranges.keys_and_ends, "category").agg(
        F.sum("spend").alias("spend"),
        F.map_from_entries(F.collect_list(F.struct("bucket", "spend"))).alias("series"),
    )
    top_categories = add_row_number(
        categories, ranges.keys, [F.desc("spend"), "category"], TRENDING_CATEGORIES
    )
    spend = F.coalesce(F.try_element_at("series", "bucket"), F.lit(0))
    return top_categories.withColumn("bucket", F.explode(_buckets())).select(
        *ranges.keys,
        "category",
        _bucket_label(),
        F.col("row_no").alias("category_no"),
        to_cents(spend).alias("spend"),
    )


def _daily_spend(activity: Activity) -> DataFrame:
    return activity.purchases.select("account_id", "day", "spend")


def _tie_break_score(period: Column) -> Column:
    """Subtract a tiny offset from ``spend`` so earlier periods win ties; rounding removes it.

    Taking the max of a struct is equivalent, but forces sort-based instead of hash aggregation.
    """
    return F.col("spend") - period * F.lit(_TIE_BREAK_EPSILON)


def _period_from_score(score: Column) -> Column:
    return ((to_cents(score) - score) / F.lit(_TIE_BREAK_EPSILON)).cast("int")


def _group_by_month(ranges: Ranges, range_rows: DataFrame) -> GroupedData:
    """Group rows by range and month number, including months of the range that have no rows."""
    months = F.sequence(month_number("date_from"), month_number("date_to"))
    month_spine = ranges.frame.withColumn("month", F.explode(months))
    with_month = range_rows.withColumn("month", month_number("day"))
    return union_by_name(with_month, month_spine).groupBy(*ranges.keys, "month")


def _is_yearly() -> Column:
    return F.year("date_from") != F.year("date_to")


def _bucket_of(date_column: str) -> Column:
    """Return the date's time bucket, identified by the number of its first month."""
    return F.when(_is_yearly(), F.year(date_column) * 12).otherwise(
        month_number(date_column)
    )


def _buckets() -> Column:
    step = F.when(_is_yearly(), 12).otherwise(1)
    return F.sequence(_bucket_of("date_from"), _bucket_of("date_to"), step)


def _bucket_label() -> Column:
    start = month_from_number(F.col("bucket"))
    return (
        F.when(_is_yearly(), year_label(start))
        .otherwise(month_label(start))
        .alias("bucket")
    )
