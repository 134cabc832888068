"""Transform raw order lines into typed, de-identified items and anonymized orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions.categories import Classifier, RuleSet
from cartledger.functions.dates import (
    DEFAULT_ZONE,
    local_date,
    local_hour,
    format_local_iso,
)
from cartledger.functions.money import to_cents
from cartledger.functions.parsing import (
    prevent_filter_pushdown,
    is_missing,
    null_to_empty,
    parse_amount,
    parse_instant,
    parse_quantity,
)
from cartledger.functions.payments import payment_networks
from cartledger.operators.numbering import number_rows

# The only two order statuses in an export that the pipeline recognizes.
CLOSED, CANCELLED = "Closed", "Cancelled"

# An order id is only unique within its account.
ORDER_ID_COLUMNS = ("account_id", "order_id")


def parse_line_timestamps(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``ts``, local date and hour, and exact ``amount``; drop lines with no valid timestamp."""
    return _with_time_and_amount(lines, F.col("order_date"), zone).filter(
        F.col("ts").isNotNull()
    )


def filter_valid_lines(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keep only purchases (lines of closed orders) and apply ``parse_line_timestamps``."""
    return parse_line_timestamps(lines.filter(F.col("order_status") == CLOSED), zone)


def build_items_with_order_id(
    lines: DataFrame, classifier: Classifier, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build ``clean_items`` rows plus the ``order_id`` and exact ``amount`` that a load needs."""
    return to_items(
        _parse_item_fields(filter_valid_lines(lines, zone), classifier), zone
    )


def parse_lines(
    lines: DataFrame, classifier: Classifier, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Parse the text fields of each line; ``ts`` is null for rejected lines.

    The rows stay narrow for caching and shuffling. ``to_items`` adds the derived columns.
    """
    time_if_closed = F.when(F.col("order_status") == CLOSED, F.col("order_date"))
    return _parse_item_fields(
        _with_time_and_amount(lines, time_if_closed, zone), classifier
    )


def to_items(parsed: DataFrame, zone: str, *passthrough_cols: str) -> DataFrame:
    """Add derived item columns to valid ``parse_lines`` rows, with ``passthrough_cols`` last."""
    return parsed.select(
        "line_id",
        *ORDER_ID_COLUMNS,
        "ts",
        format_local_iso(F.col("ts"), zone).alias("local_ts"),
        "local_date",
        "local_hour",
        "amount",
        to_cents(F.col("amount")).alias("total"),
        "quantity",
        "category",
        "payment",
        "shipping_charge",
        *passthrough_cols,
    )


def clean_items(
    lines: DataFrame, classifier: Classifier, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return one typed item per valid line, without order id, product or card digits.

    Supports streaming DataFrames.
    """
    return build_items_with_order_id(lines, classifier, zone).drop("order_id", "amount")


def line_categories(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the winning rule and category of every line, including rejected lines."""
    rule_no = rules.winning_rule(F.col("product_name"))
    classified = lines.select("line_id", rule_no.alias("rule_no"))
    return classified.withColumn("category", rules.category_of_rule(F.col("rule_no")))


def line_payments(lines: DataFrame) -> DataFrame:
    """Return the card networks of every line, including rejected lines."""
    networks = payment_networks(F.col("payment_method_type"))
    return lines.select("line_id", networks.alias("payment"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines ``filter_valid_lines`` drops, with the first applicable reason."""
    status = null_to_empty("order_status")
    raw_ts = F.col("order_date")
    reason = (
        F.when(status == CANCELLED, "cancelled")
        .when(status != CLOSED, "not_closed")
        .when(is_missing(raw_ts), "missing_date")
        .when(parse_instant(raw_ts).isNull(), "bad_date")
    )
    total = to_cents(parse_amount(F.col("total_amount")))
    return lines.filter(reason.isNotNull()).select(
        "line_id", "account_id", reason.alias("reason"), total.alias("total")
    )


def summarize_orders(valid_lines: DataFrame) -> DataFrame:
    """Aggregate valid lines per order. The total is unrounded, since refunds are capped at it."""
    return valid_lines.groupBy(*ORDER_ID_COLUMNS).agg(
        F.min("line_id").alias("first_line_id"),
        F.min("local_date").alias("order_date"),
        F.count("*").alias("n_items"),
        F.sum("amount").cast("decimal(28,6)").alias("order_total"),
    )


def anonymize_order_ids(orders: DataFrame) -> DataFrame:
    """Replace ``summarize_orders`` order ids with zero-based surrogate keys in first-seen order."""
    anonymized = orders.drop("order_id")
    return number_rows(anonymized, "order_key", ["first_line_id"]).select(
        "order_key", *anonymized.columns
    )


def _with_time_and_amount(lines: DataFrame, raw_ts: Column, zone: str) -> DataFrame:
    ts = F.col("ts")
    return lines.withColumn(
        "ts", prevent_filter_pushdown(parse_instant(raw_ts))
    ).withColumns(
        {
            "order_id": null_to_empty("order_id"),
            "local_date": local_date(ts, zone),
            "local_hour": local_hour(ts, zone),
            "amount": parse_amount(F.col("total_amount")),
        }
    )


def _parse_item_fields(
    timestamped_lines: DataFrame, classifier: Classifier
) -> DataFrame:
    return classifier.categorize(timestamped_lines).select(
        "line_id",
        *ORDER_ID_COLUMNS,
        "ts",
        "local_date",
        "local_hour",
        "amount",
        parse_quantity(F.col("original_quantity")).alias("quantity"),
        "category",
        payment_networks(F.col("payment_method_type")).alias("payment"),
        to_cents(parse_amount(F.col("shipping_charge"))).alias("shipping_charge"),
    )
