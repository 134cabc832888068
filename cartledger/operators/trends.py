"""Time-series and cross-account analyses built on the dashboard measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.functions.dates import (
    month_from_number,
    month_label,
    month_number,
    year_label,
)
from cartledger.functions.labels import is_late_night, persona
from cartledger.functions.money import money_sum, ratio, ratio_or_zero, to_cents
from cartledger.operators.frames import union_by_name
from cartledger.operators.numbering import number_rows
from cartledger.operators.orders import refunds_by_order_date
from cartledger.operators.reports import yearly_spend_vs_refund
from cartledger.sources.warehouse import Warehouse

TRAILING_MONTHS = 12
INACTIVE = "Inactive"
UNKNOWN_SEGMENT = "Unknown"

_WINDOW_MEASURES = ("gross", "orders", "refunded")


def trailing_year(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute each account's trailing-twelve-month metrics for every month of its history.

    Uses a running sum of window entry and exit deltas to avoid copying each row into twelve
    windows. Each running total is then forward-filled until the next change.
    """
    account_window = Window.partitionBy("account_id").orderBy("month")
    full_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_purchase = F.max("bought_in").over(full_window)
    start = F.greatest("month", F.min("bought_in").over(full_window))
    end = F.least(F.lead("month").over(account_window) - 1, last_purchase)
    running_totals = _window_deltas(items, refunds).select(
        "account_id",
        F.when(
            last_purchase.isNotNull() & (start <= end), F.sequence(start, end)
        ).alias("span"),
        *(F.sum(name).over(account_window).alias(name) for name in _WINDOW_MEASURES),
    )
    return running_totals.withColumn("month", F.explode("span")).select(
        "account_id",
        month_label(month_from_number(F.col("month"))).alias("month"),
        to_cents(F.col("gross")).alias("gross"),
        "orders",
        to_cents(F.col("refunded")).alias("refunded"),
        ratio_or_zero(F.col("refunded") * 100, F.col("gross")).alias("refund_pct"),
    )


def persona_migration(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Count accounts by year, persona and previous year's persona."""
    purchase_rows = items.select(
        "account_id", F.trunc("local_date", "year").alias("year"), "total", "local_hour"
    )
    refund_rows = refunds_by_order_date(items, refunds).select(
        "account_id", F.trunc("order_date", "year").alias("year"), "refunded"
    )
    item_count = F.count("total")
    late_item_count = F.count_if(is_late_night(F.col("local_hour")))
    persona_label = persona(
        item_count, late_item_count, money_sum("total"), money_sum("refunded")
    )
    personas = (
        union_by_name(purchase_rows, refund_rows)
        .groupBy("account_id", "year")
        .agg(item_count.alias("items"), persona_label.alias("persona"))
        .filter(F.col("items") > 0)
    )
    account_window = Window.partitionBy("account_id").orderBy("year")
    active_prior_year = F.lag("year").over(account_window) == F.add_months("year", -12)
    previous = F.when(
        active_prior_year, F.lag("persona").over(account_window)
    ).otherwise(INACTIVE)
    return (
        personas.withColumn("previous_persona", previous)
        .groupBy(year_label("year").alias("year"), "persona", "previous_persona")
        .agg(F.count("*").alias("accounts"))
    )


def segment_scorecard(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Compute spend, refunds, order value and exact median net spend by segment and order year.

    A segment contains a large share of all accounts, and ``median`` would collect them in a single
    task. Instead, rows are numbered with a range-partitioned sort to locate the middle ones.
    """
    gross = F.col("gross")
    refunded = F.col("refunded")
    group_keys = ["segment", "year"]
    ranked = number_rows(
        _account_years(warehouse, accounts), "place", ["net"], within=group_keys
    )
    totals = ranked.groupBy(*group_keys).agg(
        F.count("*").alias("accounts"),
        F.sum("orders").alias("orders"),
        money_sum(gross).alias("gross"),
        money_sum(refunded).alias("refunded"),
    )
    group_size = F.col("accounts")
    median_index = F.explode(
        F.array(F.shiftright(group_size - 1, 1), F.shiftright(group_size, 1))
    )
    return (
        totals.withColumn("place", median_index)
        .join(ranked.select(*group_keys, "place", "net"), [*group_keys, "place"])
        .groupBy(*totals.columns)
        .agg(
            ratio(gross, F.col("orders")).alias("avg_order_value"),
            ratio(refunded * 100, gross).alias("refund_pct"),
            F.avg("net").cast("double").alias("median_account_net"),
        )
    )


def _account_years(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    return (
        yearly_spend_vs_refund(warehouse)
        .join(accounts, "account_id", "left")
        .select(
            F.coalesce("segment", F.lit(UNKNOWN_SEGMENT)).alias("segment"),
            "year",
            "orders",
            F.col("spend").alias("gross"),
            "refunded",
            to_cents(F.col("spend") - F.col("refunded")).alias("net"),
        )
    )


def _window_deltas(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute monthly trailing-window deltas per account; ``bought_in`` marks months with items.

    An order's entry expires early if the order reappears in a later month within the window,
    which prevents double counting.
    """
    month = F.col("month")
    gross = F.col("gross")
    refunded = F.col("refunded")
    expiry = month + TRAILING_MONTHS
    order_window = Window.partitionBy("account_id", "order_key").orderBy(month)
    purchase_deltas = F.array(
        _delta_struct(month, gross=gross, orders=1, bought_in=month),
        _delta_struct(expiry, gross=-gross),
        _delta_struct(F.least(expiry, "next_month"), orders=-1),
    )
    purchase_rows = (
        items.groupBy(
            "account_id", "order_key", month_number("local_date").alias("month")
        )
        .agg(money_sum("total").alias("gross"))
        .withColumn("next_month", F.lead(month).over(order_window))
        .select("account_id", F.inline(purchase_deltas))
    )
    refund_deltas = F.array(
        _delta_struct(month, refunded=refunded),
        _delta_struct(expiry, refunded=-refunded),
    )
    refund_rows = (
        refunds_by_order_date(items, refunds)
        .withColumn("month", month_number("order_date"))
        .select("account_id", F.inline(refund_deltas))
    )
    sums = [F.sum(name).alias(name) for name in _WINDOW_MEASURES]
    by_month = union_by_name(purchase_rows, refund_rows).groupBy("account_id", month)
    return by_month.agg(F.max("bought_in").alias("bought_in"), *sums)


def _delta_struct(
    month: Column,
    gross: Column | int = 0,
    orders: int = 0,
    refunded: Column | int = 0,
    bought_in: Column | None = None,
) -> Column:
    return F.struct(
        month.alias("month"),
        to_cents(F.lit(gross)).alias("gross"),
        F.lit(orders).alias("orders"),
        to_cents(F.lit(refunded)).alias("refunded"),
        F.lit(bought_in).cast("int").alias("bought_in"),
    )
