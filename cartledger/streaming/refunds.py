"""Streaming jobs for refunds. Attempts, retries and their orders can arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.functions.money import money_sum, to_cents
from cartledger.functions.parsing import parse_amount
from cartledger.operators.frames import union_by_name
from cartledger.operators.order_lines import ORDER_ID_COLUMNS, filter_valid_lines
from cartledger.operators.refunds import (
    PAYOUT_KEY,
    filter_completed_refunds,
    get_latest_batches,
    match_and_cap_refunds,
)
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import cached
from cartledger.streaming.store import BATCH_NO, MicroBatch, TableStore, TableSpec

# Sums are also stored at full six-decimal precision so that incremental updates stay exact.
PAYOUTS = TableSpec(
    """account_id bigint, order_id string, refund_date string, creation_date string,
    refunds bigint, superseded bigint, amount decimal(18,2), exact_amount decimal(28,6)""",
    key=PAYOUT_KEY,
)
BALANCES = TableSpec(
    """account_id bigint, order_id string, order_date date, n_items bigint,
    order_total decimal(18,2), refunds bigint, refunded decimal(18,2), exact_total decimal(28,6)""",
    key=ORDER_ID_COLUMNS,
)
HELD_REFUNDS = TableSpec(
    """account_id bigint, order_id string, refund_date string, creation_date string,
    refund_amount string""",
    key=ORDER_ID_COLUMNS,
    thinned=lambda df, _: get_latest_batches(df),
)


def track_refund_batches(
    refund_log: DataFrame, target: str, interval: str | None = None
) -> DataFrame:
    """Maintain and return a table of each payout's latest refund batch."""
    store = TableStore(refund_log.sparkSession, target, {"payouts": PAYOUTS})
    # Represent each new row as a payout with a single-row batch, so it merges like a stored payout.
    payout_updates = filter_completed_refunds(refund_log).select(
        *PAYOUT_KEY,
        "creation_date",
        F.lit(1).alias("refunds"),
        F.lit(0).alias("superseded"),
        parse_amount(F.col("refund_amount")).alias("exact_amount"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        existing_payouts = store.read("payouts", only=batch_df).select(batch_df.columns)
        batch.write(
            "payouts",
            _merge_batches(
                batch_df.union(existing_payouts), HotKeys.find(batch_df, PAYOUT_KEY)
            ),
        )

    store.follow(payout_updates, process_batch, interval)
    return store.read("payouts").drop("exact_amount", BATCH_NO)


def track_order_balances(
    order_lines: DataFrame,
    refund_log: DataFrame,
    target: str,
    time_zone: str = DEFAULT_ZONE,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return a table of each order's total and capped refunds.

    Each payout's latest rows are retained whether or not its order has arrived, because a late
    order line changes the cap and every refund must then be rescaled and rounded again. A
    micro-batch recomputes only the orders it affects.
    """
    store = TableStore(
        order_lines.sparkSession,
        target,
        {"balances": BALANCES, "held_refunds": HELD_REFUNDS},
    )
    purchases = filter_valid_lines(order_lines, time_zone).select(
        *ORDER_ID_COLUMNS,
        F.col("local_date").alias("order_date"),
        F.lit(1).alias("n_items"),
        to_cents(F.col("amount")).alias("order_total"),
        F.col("amount").alias("exact_total"),
    )
    refunds = filter_completed_refunds(refund_log).drop("reversal_reason")
    is_purchase = F.col("n_items").isNotNull()

    def process_batch(events: DataFrame, batch: MicroBatch) -> None:
        new_refunds = events.filter(~is_purchase).select(refunds.columns)
        all_refunds = new_refunds.union(
            store.read("held_refunds", events).select(refunds.columns)
        )
        orders = _merge_orders(
            union_by_name(events.filter(is_purchase), store.read("balances", events))
        )
        with cached(all_refunds, orders):
            batch.write("held_refunds", new_refunds)
            batch.write("balances", _with_refunds(orders, all_refunds))

    store.follow(union_by_name(purchases, refunds), process_batch, interval)
    return store.read("balances").drop("exact_total", BATCH_NO)


def _merge_batches(batches: DataFrame, hot_keys: HotKeys) -> DataFrame:
    is_latest = F.col("creation_date") == F.col("latest")
    refund_count = F.sum(F.when(is_latest, F.col("refunds")))
    amount = F.sum(F.when(is_latest, F.col("exact_amount")))
    with_latest_date = hot_keys.with_totals(batches, latest=F.max("creation_date"))
    return with_latest_date.groupBy(
        *PAYOUT_KEY, F.col("latest").alias("creation_date")
    ).agg(
        refund_count.alias("refunds"),
        (F.sum("superseded") + F.sum("refunds") - refund_count).alias("superseded"),
        to_cents(amount).alias("amount"),
        amount.alias("exact_amount"),
    )


def _merge_orders(subtotals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("n_items", "order_total", "exact_total")
    ]
    return subtotals.groupBy(*ORDER_ID_COLUMNS).agg(
        F.min("order_date").alias("order_date"), *sums
    )


def _with_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    refund_caps = orders.select(
        *ORDER_ID_COLUMNS, F.col("exact_total").alias("order_total")
    )
    refund_totals = (
        match_and_cap_refunds(refunds, refund_caps)
        .groupBy(*ORDER_ID_COLUMNS)
        .agg(F.count("*").alias("refunds"), money_sum("amount").alias("refunded"))
    )
    balances = orders.join(refund_totals, list(ORDER_ID_COLUMNS), "left")
    return balances.withColumns(
        {n: F.coalesce(n, F.lit(0)) for n in ("refunds", "refunded")}
    )
