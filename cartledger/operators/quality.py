"""Data quality checks for raw exports and the warehouse. Findings never fail a job."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.functions.dates import year_label
from cartledger.functions.key_sets import bitmap_word_index, bitmap_count_distinct
from cartledger.functions.money import sum_counts, money_sum, to_cents
from cartledger.functions.parsing import is_missing, parse_instant, parse_number
from cartledger.functions.privacy import DIGIT, EMAIL_MARKER, ORDER_ID
from cartledger.operators.frames import union_by_name
from cartledger.operators.orders import order_balances
from cartledger.operators.refunds import CAP_TOLERANCE
from cartledger.sources.warehouse import Warehouse

# Each capped refund is rounded separately, which can add this much to its order's sum.
ROUNDING_TOLERANCE_PER_REFUND = Decimal("0.005")


def constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Return the number of checked rows and violations for each rule and table.

    The rules are ``null_value`` and ``repeated_key`` for every table, ``unknown_order`` for items
    and refunds, ``hour_range`` for items, and ``no_items`` and ``wrong_order_date`` for orders.
    """
    invalid_hour = ~F.col("local_hour").between(0, 23)
    counts = union_by_name(
        _column_checks(warehouse.orders, "wh_orders"),
        _column_checks(warehouse.items, "wh_items", hour_range=invalid_hour),
        _column_checks(warehouse.refunds, "wh_refunds"),
        _cross_table_checks(warehouse),
    )
    checked = F.max("checked").over(Window.partitionBy("table_name"))
    return counts.select(
        "rule_name", "table_name", checked.alias("checked"), "violations"
    )


def privacy_findings(
    items: DataFrame, refunds: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Report rows that would leak sensitive data to a dashboard, omitting the sensitive text."""
    item_checks = {
        "payment_digits": F.col("payment").rlike(DIGIT),
        "unknown_category": ~F.col("category").isin(list(categories)),
    }
    refund_checks = {
        "order_id_in_reason": F.col("reason").rlike(ORDER_ID),
        "mail_in_reason": F.col("reason").rlike(EMAIL_MARKER),
    }
    return union_by_name(
        _find_leaks(items, "wh_items", "item_id", item_checks),
        _find_leaks(refunds, "wh_refunds", "refund_id", refund_checks),
    )


def over_refunded_orders(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return orders whose refunds exceed the cap by more than the rounding tolerance."""
    excess = to_cents(F.col("refunded") - F.col("order_total"))
    tolerance = F.lit(CAP_TOLERANCE) + F.col("refunds") * F.lit(
        ROUNDING_TOLERANCE_PER_REFUND
    )
    return (
        order_balances(items, refunds)
        .filter((F.col("refunds") > 0) & (excess > tolerance))
        .select(
            "order_key", "order_total", "refunded", "refunds", excess.alias("excess")
        )
    )


def field_parse_stats(lines: DataFrame, refund_log: DataFrame) -> DataFrame:
    """Count values the load would silently replace or drop, per raw timestamp or numeric field."""
    line_parsers = {
        "order_date": parse_instant,
        "total_amount": parse_number,
        "original_quantity": parse_number,
        "shipping_charge": parse_number,
    }
    refund_parsers = {
        "creation_date": parse_instant,
        "refund_date": parse_instant,
        "refund_amount": parse_number,
    }
    return union_by_name(
        _table_parse_stats(lines, "order_history", line_parsers),
        _table_parse_stats(refund_log, "refund_details", refund_parsers),
    )


def yearly_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile each account's yearly spend by item date with its spend by order date.

    ``by_order_date = by_item_date + moved_in - moved_out - without_order`` holds in every row.
    """
    item_year = F.col("item_year")
    order_year = F.col("order_year")
    spend = F.col("spend")
    order_spend = (
        items.groupBy(
            "account_id", "order_key", F.trunc("local_date", "year").alias("item_year")
        )
        .agg(money_sum("total").alias("spend"))
        .join(
            orders.select(
                "order_key", F.trunc("order_date", "year").alias("order_year")
            ),
            "order_key",
            "left",
        )
    )
    years_differ = item_year != order_year
    years = F.when(years_differ, F.array(item_year, order_year)).otherwise(
        F.array(item_year)
    )
    is_item_year = F.col("year") == item_year
    is_order_year = F.col("year") == order_year
    conditions = {
        "by_item_date": is_item_year,
        "by_order_date": is_order_year,
        "moved_in": is_order_year & years_differ,
        "moved_out": is_item_year & years_differ,
        "without_order": order_year.isNull(),
    }
    sums = [
        money_sum(F.when(cond, spend)).alias(name) for name, cond in conditions.items()
    ]
    yearly = (
        order_spend.withColumn("year", F.explode(years))
        .groupBy("account_id", "year")
        .agg(*sums)
    )
    return yearly.withColumn("year", year_label("year"))


def _column_checks(table: DataFrame, table_name: str, **row_rules: Column) -> DataFrame:
    """Evaluate single-table rules in one pass, treating the first column as the primary key.

    Only if there are duplicate or null keys is the table scanned again, shuffling one row per key
    to count the duplicates.
    """
    rules = {"null_value": reduce(or_, map(F.isnull, table.columns)), **row_rules}
    key = F.col(table.columns[0])
    per_bitmap_word = table.groupBy(bitmap_word_index(key)).agg(
        F.count("*").alias("checked"),
        bitmap_count_distinct(key).alias("keys"),
        *(F.count_if(is_violation).alias(rule) for rule, is_violation in rules.items()),
    )
    sums = (sum_counts(column).alias(column) for column in ("checked", "keys", *rules))
    totals = per_bitmap_word.agg(*sums).first().asDict() | {"repeated_key": 0}
    if _has_duplicate_or_null_keys(totals):
        totals["repeated_key"] = table.groupBy(key).count().filter("count > 1").count()
    report_cols = ("checked", "repeated_key", *rules)
    counts = table.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(table_name).alias("table_name"),
        *(F.lit(totals[column]).cast("long").alias(column) for column in report_cols),
    )
    return counts.unpivot(["table_name", "checked"], None, "rule_name", "violations")


def _has_duplicate_or_null_keys(totals: Mapping[str, int]) -> bool:
    """Return whether the row count exceeds the number of distinct non-null keys."""
    return totals["checked"] > totals["keys"]


def _cross_table_checks(warehouse: Warehouse) -> DataFrame:
    """Evaluate cross-table rules on one row per order key to avoid a separate join per rule."""
    references = (
        union_by_name(
            warehouse.items.select("order_key", "local_date", F.lit(1).alias("items")),
            warehouse.refunds.select("order_key", F.lit(1).alias("refunds")),
        )
        .groupBy("order_key")
        .agg(
            F.sum("items").alias("items"),
            F.sum("refunds").alias("refunds"),
            F.min("local_date").alias("first_day"),
        )
    )
    orders = warehouse.orders.select(
        "order_key", "order_date", F.lit(True).alias("stored")
    )
    has_order = F.col("stored").isNotNull()

    def build_row(rule_name: str, table_name: str, violations: Column) -> Column:
        name_cols = F.lit(rule_name).alias("rule_name"), F.lit(table_name).alias(
            "table_name"
        )
        return F.struct(*name_cols, violations.alias("violations"))

    date_mismatch = F.col("order_date") != F.col("first_day")
    rows = [
        build_row(
            "unknown_order", "wh_items", sum_counts(F.when(~has_order, F.col("items")))
        ),
        build_row(
            "unknown_order",
            "wh_refunds",
            sum_counts(F.when(~has_order, F.col("refunds"))),
        ),
        build_row(
            "no_items", "wh_orders", F.count_if(has_order & F.col("items").isNull())
        ),
        build_row("wrong_order_date", "wh_orders", F.count_if(date_mismatch)),
    ]
    counts = references.join(orders, "order_key", "full").agg(
        F.array(*rows).alias("rows")
    )
    return counts.select(F.inline("rows"))


def _find_leaks(
    table: DataFrame, name: str, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    matches = F.array(*(F.when(cond, finding) for finding, cond in checks.items()))
    findings = table.select(
        F.lit(name).alias("table_name"),
        F.col(key).alias("row_id"),
        F.explode(matches).alias("finding"),
        "account_id",
    )
    return findings.filter(F.col("finding").isNotNull())


def _table_parse_stats(
    table: DataFrame, table_name: str, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count the parseable, missing and malformed values of each field in one scan.

    Pre-aggregating per account turns the distinct count of affected accounts into a plain count.
    """
    per_account = table.groupBy("account_id").agg(
        F.count("*").alias("rows"),
        *(
            F.count(parse(F.col(f))).alias(f"{f}_readable")
            for f, parse in parsers.items()
        ),
        *(F.count_if(is_missing(F.col(f))).alias(f"{f}_missing") for f in parsers),
    )

    def summarize_field(field: str) -> Column:
        parseable = F.col(f"{field}_readable")
        missing = F.col(f"{field}_missing")
        malformed = F.col("rows") - parseable - missing
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field).alias("field_name"),
            sum_counts(parseable).alias("readable"),
            sum_counts(missing).alias("missing"),
            sum_counts(malformed).alias("malformed"),
            F.count_if(malformed > 0).alias("accounts_affected"),
        )

    field_stats = per_account.agg(
        F.array(*map(summarize_field, parsers)).alias("fields")
    )
    return field_stats.select(F.inline("fields"))
