"""Individual load steps, for validating an export or tracing a metric to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators import export_files, order_lines, refunds
from cartledger.sources.scratch import resolve_target
from cartledger.sources.tables import read_rules, read_table
from cartledger.sources.versions import publish_tables


def locate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find each account's order and refund files and report whether they can be loaded."""
    return export_files.locate_files(read_table(spark, folder, "export_files"))


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all order files into string columns, regardless of each file's column order."""
    return export_files.read_order_files(read_table(spark, folder, "export_files"))


def read_refund_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Parse all valid refund files and list the invalid ones in a ``set_aside`` table."""
    files = read_table(spark, folder, "export_files")
    invalid_files = export_files.find_invalid_files(files, export_files.REFUND_FILE)
    publish_tables(
        spark,
        resolve_target(spark, target, "refund_files"),
        {"set_aside": invalid_files},
    )
    return export_files.read_refund_files(files)


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Convert closed order lines to typed items in local time, with sensitive data removed."""
    return order_lines.clean_items(
        _read_order_lines(spark, folder), read_rules(spark, folder)
    )


def categorize_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first matching rule and its category for each line's product name."""
    return order_lines.line_categories(
        _read_order_lines(spark, folder), read_rules(spark, folder)
    )


def normalize_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each line's payment method to sorted card networks without card digits."""
    return order_lines.line_payments(_read_order_lines(spark, folder))


def anonymize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order dates, item counts and totals with gapless surrogate keys in first-seen order."""
    return order_lines.anonymize_order_ids(_build_orders(spark, folder))


def rejected_order_lines(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write rejected order lines and their rejection reasons to a ``quarantine`` table."""
    tables = {
        "quarantine": order_lines.get_rejected_lines(_read_order_lines(spark, folder))
    }
    return publish_tables(spark, resolve_target(spark, target, "quarantine"), tables)[
        "quarantine"
    ]


def dedupe_refund_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate completed refunds, keeping only the latest batch when one was retried."""
    return refunds.get_latest_batches(
        refunds.filter_completed_refunds(_read_refund_log(spark, folder))
    )


def clean_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate refunds, match them to loaded orders and cap them at the order total."""
    completed = refunds.filter_completed_refunds(_read_refund_log(spark, folder))
    capped = refunds.match_and_cap_refunds(completed, _build_orders(spark, folder))
    return refunds.get_paid_refunds(capped, "order_id")


def unmatched_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose refunds the load skips, with the cause."""
    return refunds.find_unmatched_orders(
        _read_order_lines(spark, folder), _read_refund_log(spark, folder)
    )


def refund_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each account's logged refunds overstate actual ones, by cleaning step."""
    return refunds.compute_overstatement(
        _read_refund_log(spark, folder), _build_orders(spark, folder)
    )


def _read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_history")


def _read_refund_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "refund_details")


def _build_orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines.summarize_orders(
        order_lines.filter_valid_lines(_read_order_lines(spark, folder))
    )
