"""Streaming jobs for purchases: the item table and two incrementally updated aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions.categories import RuleSet
from cartledger.functions.dates import (
    DEFAULT_ZONE,
    days_spanned,
    month_label,
    month_start,
)
from cartledger.functions.money import money_sum
from cartledger.operators.frames import union_by_name
from cartledger.operators.order_lines import clean_items
from cartledger.sources.tables import table_path
from cartledger.streaming.store import BATCH_NO, TableStore, TableSpec, run_stream

MONTHS = TableSpec(
    "month string, spend decimal(18,2), orders bigint, items bigint", key=["month"]
)
STREAKS = TableSpec(
    """account_id bigint, first_day date, last_day date, shop_days int, longest_streak int,
    current_streak int, longest_gap int""",
    key=["account_id"],
)

# Deduplicate within blocks of 2^16 item IDs first, to limit skew when shuffling by order.
_BLOCK_BITS = 16


def load_items(
    order_lines: DataFrame,
    rules: RuleSet,
    target: str,
    time_zone: str = DEFAULT_ZONE,
    interval: str | None = None,
) -> DataFrame:
    """Clean a stream's valid order lines, append each exactly once, and return the item table."""
    items = clean_items(order_lines, rules, time_zone)
    path = table_path(target, "items")
    writer = items.writeStream.format("parquet").option("path", path)
    run_stream(order_lines.sparkSession, writer, target, interval)
    return order_lines.sparkSession.read.schema(items.schema).parquet(path)


def monthly_spend(
    items: DataFrame, target: str, interval: str | None = None
) -> DataFrame:
    """Maintain and return a table of monthly spend, exact distinct order counts and item counts.

    Structured Streaming does not support distinct counts, so orders are deduplicated instead:
    every item adds to spend and the item count, while each order is counted once per month.
    """
    items_with_month = items.withColumn("month", month_start("local_date"))
    distinct_orders = (
        items_with_month.select(
            "month", "order_key", F.shiftright("item_id", _BLOCK_BITS).alias("block")
        )
        .dropDuplicates()
        .drop("block")
        .dropDuplicates()
    )
    monthly_totals = (
        union_by_name(items_with_month.select("month", "total"), distinct_orders)
        .groupBy("month")
        .agg(
            money_sum("total").alias("spend"),
            F.count("order_key").alias("orders"),
            F.count("total").alias("items"),
        )
        .withColumn("month", month_label("month"))
    )
    return _upsert_stream(monthly_totals, target, "months", MONTHS, interval)


def buying_streaks(
    items: DataFrame, target: str, interval: str | None = None
) -> DataFrame:
    """Maintain and return a table of each account's purchase streaks and longest gap.

    A late item can merge two streaks or split a gap, so the state holds each account's set of
    purchase dates. That set has at most one entry per calendar day, and each task partially
    aggregates its dates before the shuffle.
    """
    days = F.col("days")
    streak_starts = F.array_except(
        days, F.transform(days, lambda day: F.date_add(day, 1))
    )
    streak_ends = F.array_except(
        days, F.transform(days, lambda day: F.date_sub(day, 1))
    )
    account_streaks = (
        items.groupBy("account_id")
        .agg(F.sort_array(F.collect_set("local_date")).alias("days"))
        .withColumn("streaks", F.zip_with(streak_starts, streak_ends, days_spanned))
        .select(
            "account_id",
            F.array_min(days).alias("first_day"),
            F.array_max(days).alias("last_day"),
            F.size(days).alias("shop_days"),
            F.array_max("streaks").alias("longest_streak"),
            F.element_at("streaks", -1).alias("current_streak"),
            F.coalesce(F.array_max(_day_gaps(days)), F.lit(0)).alias("longest_gap"),
        )
    )
    return _upsert_stream(account_streaks, target, "streaks", STREAKS, interval)


def _day_gaps(days: Column) -> Column:
    return F.zip_with(
        F.slice(days, 2, F.size(days)), days, lambda a, b: F.datediff(a, b)
    )


def _upsert_stream(
    updates: DataFrame, target: str, name: str, spec: TableSpec, interval: str | None
) -> DataFrame:
    store = TableStore(updates.sparkSession, target, {name: spec})
    store.follow(updates, lambda batch_df, batch: batch.write(name, batch_df), interval)
    return store.read(name).drop(BATCH_NO)
