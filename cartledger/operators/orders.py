"""Order-level views of the warehouse that link items to refunds without join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.functions.money import money_sum, ratio, ratio_or_zero, to_cents
from cartledger.operators.frames import union_by_name
from cartledger.operators.skew import HotKeys
from cartledger.sources.warehouse import Warehouse


def order_balances(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return item and refund counts and sums for each ``order_key`` with at least one item."""
    rows = union_by_name(
        items.select("order_key", "total"), refunds.select("order_key", "amount")
    )
    balances = rows.groupBy("order_key").agg(
        money_sum("total").alias("order_total"),
        F.count("total").alias("n_items"),
        money_sum("amount").alias("refunded"),
        F.count("amount").alias("refunds"),
    )
    return balances.filter(F.col("n_items") > 0)


def order_totals(warehouse: Warehouse) -> DataFrame:
    """Return the total, item count and refunded amount of each stored order that has items."""
    balances = order_balances(warehouse.items, warehouse.refunds)
    return warehouse.orders.join(balances, "order_key").select(
        "order_key", "account_id", "order_date", "order_total", "n_items", "refunded"
    )


def refunds_by_order_date(
    items: DataFrame, refunds: DataFrame, *group_cols: str
) -> DataFrame:
    """Count and sum refunds per account, order and ``group_cols``, dated by the first item.

    Dashboards attribute a refund to the original purchase date, not to the day it was paid.
    Refunds of orders without items are dropped.
    """
    order_dates = items.groupBy("order_key").agg(
        F.min("local_date").alias("order_date")
    )
    per_order = refunds.groupBy("account_id", "order_key", *group_cols).agg(
        F.count("*").alias("refunds"), money_sum("amount").alias("refunded")
    )
    return per_order.join(order_dates, "order_key")


def with_order_refunds(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add ``order_refunded`` to each item: the sum of its order's refunds, or 0 if it has none."""
    refunded = refunds.groupBy("order_key").agg(
        money_sum("amount").alias("order_refunded")
    )
    joined = HotKeys.find(items, ["order_key"]).join(items, refunded, "left")
    return joined.withColumn(
        "order_refunded", to_cents(F.coalesce("order_refunded", F.lit(0)))
    )


def item_refund_shares(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Allocate each stored order's refunds to its items in proportion to their ``total``.

    Returns ``order_key``, ``total`` and ``columns`` of every item with its ``refunded_share`` and
    ``net_cost``. If an order's items sum to 0, the proportions are undefined and its shares are 0.
    """
    items = warehouse.items.select("order_key", "total", *columns)
    refunded_orders = (
        warehouse.refunds.groupBy("order_key")
        .agg(money_sum("amount").alias("refunded"))
        .join(warehouse.orders, "order_key", "left_semi")
    )

    def add_order_totals(df: DataFrame, hot: HotKeys) -> DataFrame:
        return hot.join(
            hot.with_totals(df, order_total=F.sum("total")), refunded_orders, "left"
        )

    price = F.col("total").cast("double")
    order_total = F.col("order_total")
    refunded = F.coalesce("refunded", F.lit(0))
    # Subtracting before dividing leaves a fully refunded item at exactly 0.
    net_fraction = F.coalesce(ratio(order_total - refunded, order_total), F.lit(1.0))
    items_with_totals = HotKeys.find(items, ["order_key"]).apart(
        items, add_order_totals
    )
    return items_with_totals.select(
        *items.columns,
        # Adding 0 normalizes the -0.0 produced by a negative price to 0.0.
        (price * ratio_or_zero(refunded, order_total) + 0.0).alias("refunded_share"),
        (price * net_fraction + 0.0).alias("net_cost"),
    )
