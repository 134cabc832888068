"""Panels that break down a range by dimension: open-ended rankings and fixed-bin histograms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.functions.dates import WEEKDAYS, weekday_label
from cartledger.functions.labels import BAND_NUMBERS, band_label, is_late_night
from cartledger.functions.money import sum_counts, money_sum, to_cents, whole_percent
from cartledger.operators.frames import add_row_number, union_by_name
from cartledger.operators.ranges.activity import Activity
from cartledger.operators.ranges.selection import Ranges

TOP_REASONS = 6
TOP_PAYMENTS = 8


def category_spend(ranges: Ranges, activity: Activity) -> DataFrame:
    """Rank the categories that have an item in range by descending spend."""
    categories = _purchases_by_label(ranges, activity, "category")
    return add_row_number(categories, ranges.keys, [F.desc("spend"), "category"])


def top_two_categories(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return the top two categories and their combined share, for ranges with at least two."""

    def at_rank(n: int, column: str) -> Column:
        return F.max(F.when(F.col("row_no") == n, F.col(column)))

    top_two = (
        category_spend(ranges, activity)
        .groupBy(*ranges.keys)
        .agg(
            at_rank(1, "category").alias("first_category"),
            at_rank(1, "spend").alias("first_spend"),
            at_rank(2, "category").alias("second_category"),
            at_rank(2, "spend").alias("second_spend"),
            whole_percent(
                at_rank(1, "spend") + at_rank(2, "spend"), F.sum("spend")
            ).alias("share_pct"),
        )
    )
    return top_two.filter(F.col("second_category").isNotNull())


def payment_mix(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return the eight most used payment methods and the top one's share of all items in range."""
    range_window = Window.partitionBy(*ranges.keys)
    top_share = whole_percent(
        F.max("items").over(range_window), F.sum("items").over(range_window)
    )
    payments = _purchases_by_label(ranges, activity, "payment")
    with_share = payments.withColumn("top_share_pct", top_share.cast("int"))
    ranked = add_row_number(
        with_share, ranges.keys, [F.desc("items"), "payment"], TOP_PAYMENTS
    )
    return ranked.select(*ranges.keys, "payment", "items", "row_no", "top_share_pct")


def refund_reasons(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return the six most frequent refund reasons for orders placed in range."""
    reasons = (
        ranges.covered(activity.reasons, by=["reason"])
        .groupBy(*ranges.keys, "reason")
        .agg(F.sum("refunds").alias("refunds"))
    )
    return add_row_number(
        reasons, ranges.keys, [F.desc("refunds"), "reason"], TOP_REASONS
    )


def price_bands(ranges: Ranges, activity: Activity) -> DataFrame:
    """Count items in each of the six price bands, excluding credits."""
    bands = _histogram(
        ranges, activity.purchases_by("band_no"), "band_no", BAND_NUMBERS, ["items"]
    )
    label = band_label(F.col("band_no"), dash="\N{EN DASH}")
    return bands.select(*ranges.keys, "band_no", label.alias("band"), "items")


def weekday_rhythm(ranges: Ranges, activity: Activity) -> DataFrame:
    """Return spend and item counts for all seven days of the week, numbered from Monday."""
    daily = activity.purchases.withColumn("weekday_no", F.weekday("day"))
    days = _histogram(
        ranges, daily, "weekday_no", range(len(WEEKDAYS)), ["spend", "items"]
    )
    return days.select(
        *ranges.keys,
        "weekday_no",
        weekday_label(F.col("weekday_no")).alias("weekday"),
        to_cents(F.col("spend")).alias("spend"),
        "items",
    )


def hourly_rhythm(ranges: Ranges, activity: Activity) -> DataFrame:
    """Count items in each of the 24 local hours and flag the late-night hours."""
    daily = activity.purchases_by("local_hour").withColumnRenamed("local_hour", "hour")
    hours = _histogram(ranges, daily, "hour", range(24), ["items"])
    return hours.withColumn("is_late", is_late_night(F.col("hour")))


def _purchases_by_label(
    ranges: Ranges, activity: Activity, dimension: str
) -> DataFrame:
    in_range = ranges.covered(activity.purchases_by(dimension), by=[dimension])
    return in_range.groupBy(*ranges.keys, dimension).agg(
        money_sum("spend").alias("spend"), F.sum("items").alias("items")
    )


def _histogram(
    ranges: Ranges,
    daily: DataFrame,
    bin_col: str,
    bins: Iterable[int],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per range and bin. Each range is shuffled as one wide row, then exploded."""
    in_range = ranges.covered(
        daily.select("account_id", "day", bin_col, *measures), by=[bin_col]
    )

    def aggregate_bin(value: int) -> Column:
        sums = [
            sum_counts(F.when(F.col(bin_col) == value, F.col(m))).alias(m)
            for m in measures
        ]
        return F.struct(F.lit(value).alias(bin_col), *sums)

    bin_totals = F.array(*map(aggregate_bin, bins)).alias("bars")
    wide = union_by_name(in_range, ranges.frame).groupBy(*ranges.keys).agg(bin_totals)
    return wide.select(*ranges.keys, F.inline("bars"))
