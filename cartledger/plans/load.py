"""Build the warehouse from staged export rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.functions.categories import Classifier
from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.functions.money import sum_counts, money_sum
from cartledger.operators.frames import union_by_name
from cartledger.operators.numbering import number_rows
from cartledger.operators.order_lines import (
    ORDER_ID_COLUMNS,
    anonymize_order_ids,
    to_items,
    parse_lines,
    summarize_orders,
)
from cartledger.operators.orders import order_totals
from cartledger.operators.quality import constraint_violations
from cartledger.operators.refunds import (
    filter_completed_refunds,
    get_paid_refunds,
    match_and_cap_refunds,
)
from cartledger.operators.reports import monthly_spend
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import cached, scratch_scope
from cartledger.sources.tables import write_table
from cartledger.sources.versions import new_version
from cartledger.sources.warehouse import TABLE_KEYS, Warehouse

LOAD_MEASURES = ("items", "orders", "gross", "refunds", "refunded", "skipped")


class LoadValidationError(RuntimeError):
    """The written tables violate a warehouse constraint and were not published."""


class CleanExports(NamedTuple):
    """Warehouse rows that are ready to be written, and the ``skipped`` refund count per account.

    ``senders`` holds the ``account_id`` of every order line, including those filtered out.
    """

    warehouse: Warehouse
    skipped: DataFrame
    senders: DataFrame


@contextmanager
def clean_exports(
    lines: DataFrame, log: DataFrame, classifier: Classifier, zone: str
) -> Iterator[CleanExports]:
    """Parse the order lines once, assign surrogate keys and reconcile refunds with orders.

    Write the result inside the ``with`` block. The mapping from order IDs to keys would reverse
    the anonymisation, so it is only cached for the duration of the block and never written out.
    """
    parsed_lines = parse_lines(lines, classifier, zone)
    valid_lines = parsed_lines.filter(F.col("ts").isNotNull())
    orders = summarize_orders(valid_lines)
    completed_refunds = filter_completed_refunds(log)
    with cached(parsed_lines, orders, compress=False):
        jobs = [
            lambda: anonymize_order_ids(orders),
            lambda: HotKeys.find(completed_refunds, ORDER_ID_COLUMNS),
        ]
        anonymized_orders, hot_keys = run_concurrently(lines.sparkSession, jobs)
        order_keys = anonymized_orders.select("first_line_id", "order_key")
        # Cached orders are partitioned by order ID, so join refunds on it and add their keys later.
        reconciled = match_and_cap_refunds(completed_refunds, orders, hot_keys)
        reconciled = reconciled.drop(
            "order_id", "n_items", "order_total", "claimed", "order_claims"
        )
        with cached(reconciled, compress=False):
            jobs = [
                lambda: _build_item_table(valid_lines, orders, order_keys, zone),
                lambda: _build_refund_table(reconciled, order_keys, zone),
            ]
            warehouse = Warehouse(
                anonymized_orders, *run_concurrently(lines.sparkSession, jobs)
            )
            unmatched = reconciled.filter(~F.col("matched")).groupBy("account_id")
            skipped_counts = unmatched.agg(F.count("*").alias("skipped"))
            yield CleanExports(
                warehouse, skipped_counts, parsed_lines.select("account_id")
            )


def load_warehouse(
    lines: DataFrame,
    log: DataFrame,
    classifier: Classifier,
    target: str,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Replace the warehouse at ``target`` and return the load summary per account.

    The tables are validated after they are written and before they are published. The views from
    ``register_views`` are then registered in the session.
    """
    with (
        scratch_scope(),
        new_version(lines.sparkSession, target) as folder,
        clean_exports(lines, log, classifier, zone) as cleaned,
    ):
        warehouse = cleaned.warehouse.write(folder, classifier.categories)
        accounts = union_by_name(cleaned.senders, log.select("account_id"))
        summary = finalize_load(
            warehouse, load_summary(warehouse, cleaned.skipped, accounts), folder
        )
    register_views(warehouse)
    return summary


def finalize_load(warehouse: Warehouse, summary: DataFrame, folder: str) -> DataFrame:
    """Write the load summary next to the written tables and raise on any constraint violation."""
    jobs = [
        lambda: constraint_violations(warehouse)
        .filter(F.col("violations") > 0)
        .collect(),
        lambda: write_table(summary, folder, "load_summary"),
    ]
    violations, summary_table = run_concurrently(summary.sparkSession, jobs)
    if violations:
        messages = [
            f"{row.rule_name} in {row.table_name} ({row.violations})"
            for row in violations
        ]
        raise LoadValidationError(
            f"the load breaks these rules: {', '.join(sorted(messages))}"
        )
    return summary_table


def load_summary(
    warehouse: Warehouse, skipped_counts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute ``LOAD_MEASURES`` for each account in ``accounts``, with zeros if no rows loaded."""
    by_account = union_by_name(
        union_tables(warehouse), skipped_counts, accounts
    ).groupBy("account_id")
    summary = by_account.agg(*table_measures(), sum_counts("skipped").alias("skipped"))
    return summary.select("account_id", *LOAD_MEASURES)


def union_tables(warehouse: Warehouse) -> DataFrame:
    """Union the three warehouse tables for aggregation with ``table_measures``."""
    return union_by_name(
        warehouse.orders.select("account_id", "order_key"),
        warehouse.items.select("account_id", "total"),
        warehouse.refunds.select("account_id", "amount"),
    )


def table_measures() -> list[Column]:
    """Return the row count and sum expressions for the output of ``union_tables``."""
    return [
        F.count("order_key").alias("orders"),
        F.count("total").alias("items"),
        F.count("amount").alias("refunds"),
        money_sum("total").alias("gross"),
        money_sum("amount").alias("refunded"),
    ]


def register_views(warehouse: Warehouse) -> None:
    """Register ``v_order_totals`` and ``v_monthly`` as temporary views in the session."""
    order_totals(warehouse).createOrReplaceTempView("v_order_totals")
    monthly_spend(warehouse).createOrReplaceTempView("v_monthly")


def get_max_keys(*tables: DataFrame) -> DataFrame:
    """Return one row with the maximum of each key across ``tables``, including foreign keys."""
    keys = union_by_name(*(table.select(*_key_columns(table)) for table in tables))
    return keys.agg(*(F.max(key).alias(key) for key in TABLE_KEYS))


def offset_keys(incoming: Warehouse, *existing_tables: DataFrame) -> Warehouse:
    """Offset the keys of newly cleaned rows above the maximum keys in ``existing_tables``."""
    max_keys = get_max_keys(*existing_tables).first()
    min_line_id = incoming.orders.agg(F.min("first_line_id")).first()[0] or 0
    offsets = {
        key: 0 if max_keys[key] is None else max_keys[key] + 1 for key in TABLE_KEYS
    }
    offsets["item_id"] -= min_line_id
    return Warehouse(
        *(
            table.withColumns(
                {key: F.col(key) + offsets[key] for key in _key_columns(table)}
            )
            for table in incoming
        )
    )


def _key_columns(table: DataFrame) -> list[str]:
    return [key for key in TABLE_KEYS if key in table.columns]


def _build_item_table(
    valid_lines: DataFrame, orders: DataFrame, order_keys: DataFrame, zone: str
) -> DataFrame:
    hot_keys = HotKeys.among(orders, ORDER_ID_COLUMNS, size=F.col("n_items"))
    keyed_lines = hot_keys.join(
        valid_lines,
        orders.join(order_keys, "first_line_id").select(*ORDER_ID_COLUMNS, "order_key"),
    )
    items = to_items(keyed_lines, zone, "order_key").drop("order_id", "amount")
    return items.withColumnRenamed("line_id", "item_id")


def _build_refund_table(
    reconciled: DataFrame, order_keys: DataFrame, zone: str
) -> DataFrame:
    """Build the refund table with deterministic IDs.

    The refund log has no key or sequence number, so IDs are assigned by sorting on row content.
    """
    keyed_refunds = get_paid_refunds(reconciled, "first_line_id", zone).join(
        order_keys, "first_line_id"
    )
    refunds = keyed_refunds.select(
        "account_id", "order_key", "amount", "reason", "refund_date"
    )
    numbered = number_rows(
        refunds, "refund_id", ["order_key", "refund_date", "amount", "reason"]
    )
    return numbered.select("refund_id", *refunds.columns)
