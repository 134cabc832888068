"""Derive paid refunds from the log of refund attempts.

An export logs a payout again on every retry, each time as a batch of rows with one creation date.
Summing the log therefore overstates refunds. Three steps correct this: deduplicate to each payout's
latest batch, drop refunds of orders that were not loaded, and cap at the order total.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions.dates import DEFAULT_ZONE, local_date
from cartledger.functions.money import money_sum, ratio, scale_to_cents, to_cents
from cartledger.functions.parsing import null_to_empty, parse_amount, parse_instant
from cartledger.operators.frames import union_by_name
from cartledger.operators.order_lines import CLOSED, ORDER_ID_COLUMNS
from cartledger.operators.skew import HotKeys

# The status and type that identify a paid refund, and the default for a missing reason.
COMPLETED, REFUND = "Completed", "Refund"
UNKNOWN_REASON = "Unknown"

# Refunds may exceed their order's total by this much before they are scaled down.
CAP_TOLERANCE = Decimal("0.01")

PAYOUT_KEY = (*ORDER_ID_COLUMNS, "refund_date")

_TEXT_FIELDS = (
    "order_id",
    "refund_date",
    "creation_date",
    "refund_amount",
    "reversal_reason",
)


def filter_completed_refunds(refund_log: DataFrame) -> DataFrame:
    """Return completed refunds, including retries, with null text replaced by empty strings."""
    is_paid = (F.col("payment_status") == COMPLETED) & (
        F.col("disbursement_type") == REFUND
    )
    fields = [null_to_empty(name).alias(name) for name in _TEXT_FIELDS]
    return refund_log.filter(is_paid).select("account_id", *fields)


def get_latest_batches(completed: DataFrame) -> DataFrame:
    """Return all rows of each payout's latest batch; identical rows in it are separate refunds.

    Creation dates are compared as strings, so unparseable values can still be ordered.
    """
    return HotKeys.find(completed, PAYOUT_KEY).apart(completed, _filter_latest_batches)


def match_and_cap_refunds(
    completed: DataFrame, orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join each payout's latest batch to ``orders``, which must include ``order_total``.

    Adds ``claimed`` (the logged amount), ``matched`` (whether the order is in ``orders``) and, for
    matched rows, ``amount``: the claim in cents, scaled down if the order's claims exceed the cap.
    Pass ``hot_keys`` if the skewed order keys in ``completed`` have already been detected.
    """

    def deduplicate_and_join(df: DataFrame, hot_orders: HotKeys) -> DataFrame:
        if hot_orders:
            latest = _filter_latest_batches(df, HotKeys.find(df, PAYOUT_KEY))
        else:
            # No payout is hot either, so both windows and the join can share one shuffle by order.
            latest = _filter_latest_batches(
                df.repartition(*ORDER_ID_COLUMNS), HotKeys(PAYOUT_KEY)
            )
        claims = latest.withColumn("claimed", parse_amount(F.col("refund_amount")))
        claims = hot_orders.with_totals(
            claims.drop("refund_amount"), order_claims=F.sum("claimed")
        )
        return hot_orders.join(claims, orders, "left")

    is_matched = F.col("order_total").isNotNull()
    amount = _cap_refund(F.col("claimed"), F.col("order_claims"), F.col("order_total"))
    if hot_keys is None:
        hot_keys = HotKeys.find(completed, ORDER_ID_COLUMNS)
    joined = hot_keys.apart(completed, deduplicate_and_join)
    return joined.withColumns(
        {"matched": is_matched, "amount": F.when(is_matched, amount)}
    )


def get_paid_refunds(
    refunds: DataFrame, order_column: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the matched rows of ``match_and_cap_refunds``, filling in missing reasons and dates.

    ``order_column`` selects the order identifier in the output: ``order_id`` or ``order_key``.
    """
    reason = F.col("reversal_reason")
    paid_at = F.coalesce(
        parse_instant(F.col("refund_date")), parse_instant(F.col("creation_date"))
    )
    return refunds.filter("matched").select(
        "account_id",
        order_column,
        "amount",
        F.when(reason == "", UNKNOWN_REASON).otherwise(reason).alias("reason"),
        F.coalesce(local_date(paid_at, zone), F.col("order_date")).alias("refund_date"),
    )


def find_unmatched_orders(lines: DataFrame, refund_log: DataFrame) -> DataFrame:
    """Return orders whose refunds the load skips, and whether each is unknown or filtered out."""
    is_valid = (F.col("order_status") == CLOSED) & parse_instant(
        F.col("order_date")
    ).isNotNull()
    line_statuses = lines.select(
        "account_id",
        null_to_empty("order_id").alias("order_id"),
        F.coalesce(is_valid, F.lit(False)).alias("loaded"),
    )
    claims = get_latest_batches(filter_completed_refunds(refund_log)).select(
        *ORDER_ID_COLUMNS, parse_amount(F.col("refund_amount")).alias("claimed")
    )
    by_order = union_by_name(line_statuses, claims).groupBy(*ORDER_ID_COLUMNS)
    summary = by_order.agg(
        F.bool_or("loaded").alias("loaded"),
        F.count("claimed").alias("refunds"),
        money_sum("claimed").alias("amount"),
    )
    cause = F.when(F.col("loaded").isNull(), "unknown_order").otherwise(
        "order_not_loaded"
    )
    is_unmatched = (F.col("refunds") > 0) & ~F.col("loaded").eqNullSafe(True)
    return summary.filter(is_unmatched).select(
        *ORDER_ID_COLUMNS, cause.alias("cause"), "refunds", "amount"
    )


def compute_overstatement(refund_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each account's refund total as logged and after each of the three cleaning steps."""
    completed = filter_completed_refunds(refund_log)
    logged = completed.select(
        "account_id", to_cents(parse_amount(F.col("refund_amount"))).alias("naive")
    )
    claimed = to_cents(F.col("claimed"))
    cleaned = match_and_cap_refunds(completed, orders).select(
        "account_id",
        claimed.alias("deduped"),
        F.when(F.col("matched"), claimed).alias("matched"),
        F.col("amount").alias("capped"),
    )
    aggregates = [
        money_sum(step).alias(step)
        for step in ("naive", "deduped", "matched", "capped")
    ]
    overstated_pct = ratio((F.col("naive") - F.col("capped")) * 100, F.col("capped"))
    per_account = union_by_name(logged, cleaned).groupBy("account_id").agg(*aggregates)
    return per_account.withColumn("overstated_pct", overstated_pct)


def _filter_latest_batches(completed: DataFrame, hot_payouts: HotKeys) -> DataFrame:
    with_latest = hot_payouts.with_totals(completed, latest=F.max("creation_date"))
    return with_latest.filter(F.col("creation_date") == F.col("latest")).select(
        *completed.columns
    )


def _cap_refund(claimed: Column, order_claims: Column, order_total: Column) -> Column:
    exceeds_cap = (order_claims != 0) & (
        order_claims > order_total + F.lit(CAP_TOLERANCE)
    )
    scaled = scale_to_cents(claimed, order_total, order_claims)
    return F.when(exceeds_cap, scaled).otherwise(to_cents(claimed))
