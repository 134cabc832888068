"""The twelve named reports.

Each takes the warehouse and the grouping columns ``by``: ``account_id`` by default, or empty for
the whole warehouse. All reports aggregate before ranking, so windows process only one row per
label. They accept either item-level rows or the output of ``pre_aggregate``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.functions.dates import (
    month_label,
    month_start,
    weekday_label,
    year_label,
)
from cartledger.functions.labels import band_label, is_late_night, open_band_number
from cartledger.functions.money import (
    sum_counts,
    money_sum,
    ratio,
    round_double_sum,
    rounded_ratio,
    to_cents,
)
from cartledger.operators.frames import add_row_number, union_by_name
from cartledger.operators.numbering import add_row_number_skew_aware
from cartledger.operators.orders import item_refund_shares, order_totals
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import materialize
from cartledger.sources.warehouse import Warehouse

PER_ACCOUNT = ("account_id",)
TOP_DAYS = 10

# Aggregation grains used by the reports: order, month and category together, or a single label.
BY_ORDER = "order_key"
_LABELS = ("category", "local_date", "local_hour", "payment", "band")


def pre_aggregate(
    warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT
) -> dict[str, Warehouse]:
    """Map ``BY_ORDER`` and each label to a warehouse whose items are aggregated to that grain.

    This lets all twelve reports share two scans of the items.
    """
    items = _item_cells(warehouse)
    aggregates = [F.sum("total").alias("total"), _item_count()]
    month = month_start("local_date").alias("local_date")
    grain = F.coalesce(*(F.when(F.grouping(label) == 0, label) for label in _LABELS))
    grouping_sets = items.groupingSets(
        [[*by, label] for label in _LABELS], *by, *_LABELS
    )
    jobs = [
        lambda: materialize(
            items.groupBy(*by, BY_ORDER, month, "category").agg(*aggregates)
        ),
        lambda: materialize(grouping_sets.agg(grain.alias("grain"), *aggregates)),
    ]
    orders, labels = run_concurrently(items.sparkSession, jobs)
    tables = {BY_ORDER: orders} | {
        name: labels.filter(F.col("grain") == name) for name in _LABELS
    }
    return {name: warehouse._replace(items=table) for name, table in tables.items()}


def totals(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Return gross and net spend, counts, average order value and refund rate.

    Monetary sums over no rows are null.
    """
    purchases = _spend_and_orders(_item_cells(warehouse), *by)
    refunds = warehouse.refunds.select(*by, "amount")
    summary = (
        union_by_name(purchases, refunds)
        .groupBy(*by)
        .agg(
            to_cents(F.sum("spend")).alias("gross_spend"),
            to_cents(F.sum("amount")).alias("refunded"),
            sum_counts("orders").alias("orders"),
            sum_counts("items").alias("items"),
        )
    )
    gross = F.col("gross_spend")
    refunded = F.col("refunded")
    return summary.select(
        *by,
        gross,
        refunded,
        to_cents(gross - refunded).alias("net_spend"),
        "orders",
        "items",
        rounded_ratio(gross, F.col("orders"), 2).alias("avg_order_value"),
        rounded_ratio(refunded * 100, gross, 1).alias("refund_rate_pct"),
    )


def yearly_spend_vs_refund(
    warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT
) -> DataFrame:
    """Return spend and refunds by the year in which the order was placed."""
    return (
        order_totals(warehouse)
        .groupBy(*by, year_label("order_date").alias("year"))
        .agg(
            money_sum("order_total").alias("spend"),
            money_sum("refunded").alias("refunded"),
            F.count("*").alias("orders"),
        )
    )


def monthly_spend(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Return monthly spend, orders and items. An order with items in two months counts in both."""
    items = _item_cells(warehouse).withColumn("month", month_start("local_date"))
    return _spend_and_orders(items, *by, "month").withColumn(
        "month", month_label("month")
    )


def category_spend(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Rank categories by descending spend, with their item count and average price."""
    categories = (
        _item_cells(warehouse).groupBy(*by, "category").agg(_spend_sum(), _item_count())
    )
    with_avg = categories.withColumn(
        "avg_item", rounded_ratio(F.col("spend"), F.col("items"), 2)
    )
    return _rank_labels(with_avg, by, [F.desc("spend"), "category"])


def day_of_week(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Return spend and item count for each day of the week with purchases, Sunday first."""
    by_weekday = _item_cells(warehouse).groupBy(
        *by, F.weekday("local_date").alias("weekday")
    )
    sunday_first = (F.col("weekday") + 1) % 7
    numbered = add_row_number(
        by_weekday.agg(_spend_sum(), _item_count()), by, [sunday_first]
    )
    return numbered.withColumn("weekday", weekday_label(F.col("weekday")))


def hourly_items(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Return item count and spend for each local hour with purchases."""
    by_hour = _item_cells(warehouse).groupBy(*by, F.col("local_hour").alias("hour"))
    return by_hour.agg(_item_count(), _spend_sum())


def late_night_share(
    warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT
) -> DataFrame:
    """Return the percentage of items bought late at night."""
    late_items = sum_counts(F.when(is_late_night(F.col("local_hour")), F.col("items")))
    share = rounded_ratio(late_items * 100, sum_counts("items"), 1)
    return _item_cells(warehouse).groupBy(*by).agg(share.alias("late_night_pct"))


def refund_reasons(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Rank refund reasons by descending refund count, with their amounts."""
    reasons = warehouse.refunds.groupBy(*by, "reason").agg(
        F.count("*").alias("refunds"), money_sum("amount").alias("amount")
    )
    hot_keys = HotKeys.find(warehouse.refunds, by)
    return add_row_number_skew_aware(reasons, hot_keys, [F.desc("refunds"), "reason"])


def payment_mix(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Rank payment methods by descending item count, with their spend."""
    payments = (
        _item_cells(warehouse).groupBy(*by, "payment").agg(_item_count(), _spend_sum())
    )
    return _rank_labels(payments, by, [F.desc("items"), "payment"])


def price_bands(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Count items per non-empty price band, cheapest first. Credits fall in the lowest band."""
    by_band = _item_cells(warehouse).groupBy(*by, "band")
    numbered = add_row_number(by_band.agg(_item_count()), by, ["band"])
    return numbered.withColumn("band", band_label(F.col("band"), dash="-"))


def top_spend_days(warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT) -> DataFrame:
    """Return the top ten days by spend, breaking ties by earliest date."""
    by_day = _item_cells(warehouse).groupBy(*by, F.col("local_date").alias("date"))
    return add_row_number(
        by_day.agg(_spend_sum(), _item_count()),
        by,
        [F.desc("spend"), "date"],
        top=TOP_DAYS,
    )


def refund_rate_by_category(
    warehouse: Warehouse, by: Sequence[str] = PER_ACCOUNT
) -> DataFrame:
    """Rank categories by descending refund rate.

    Refunds reference orders, not items, so the rate is an estimate: each order's refunds are
    allocated to its items in proportion to their value.
    """
    shares = item_refund_shares(warehouse, *by, "category")
    refunded = F.sum("refunded_share")
    rates = shares.groupBy(*by, "category").agg(
        _spend_sum(),
        round_double_sum(refunded, 2).alias("refunded_est"),
        round_double_sum(ratio(refunded * 100, F.sum("total")), 1).alias(
            "refund_pct_est"
        ),
    )
    return _rank_labels(rates, by, [F.desc_nulls_last("refund_pct_est"), "category"])


def _rank_labels(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Rank labels within ``by``, using skew-aware numbering for a global ranking.

    Categories and payment methods have low cardinality per account, but rare values add up across
    the whole warehouse.
    """
    if by:
        return add_row_number(df, by, order_by)
    materialized = materialize(df)
    return add_row_number_skew_aware(
        materialized, HotKeys.find(materialized, by), order_by
    )


def _item_cells(warehouse: Warehouse) -> DataFrame:
    """Return the items, adding an ``items`` count of 1 and price ``band`` unless pre-aggregated."""
    if "items" in warehouse.items.columns:
        return warehouse.items
    band = open_band_number(F.col("total"))
    return warehouse.items.withColumns({"items": F.lit(1), "band": band})


def _spend_sum() -> Column:
    return money_sum("total").alias("spend")


def _item_count() -> Column:
    return sum_counts("items").alias("items")


def _spend_and_orders(items: DataFrame, *by: str) -> DataFrame:
    spend = to_cents(F.sum("total")).alias("spend")
    return items.groupBy(*by).agg(
        spend, F.count_distinct("order_key").alias("orders"), _item_count()
    )
