"""Data quality checks for the warehouse, raw exports and category rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators import linking, quality, rule_review
from cartledger.sources.tables import read_rules, read_staged_exports, read_table
from cartledger.sources.warehouse import Warehouse


def check_warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each primary key, foreign key and column constraint."""
    return quality.constraint_violations(Warehouse.read(spark, folder))


def audit_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows that would leak card digits, product names, order IDs or email addresses."""
    _, items, refunds = Warehouse.read(spark, folder)
    return quality.privacy_findings(
        items, refunds, read_rules(spark, folder).categories
    )


def over_refunded_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored orders whose refunds exceed the order total."""
    _, items, refunds = Warehouse.read(spark, folder)
    return quality.over_refunded_orders(items, refunds)


def reconcile_yearly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile yearly spend between the report and the dashboard."""
    orders, items, _ = Warehouse.read(spark, folder)
    return quality.yearly_reconciliation(orders, items)


def defaulted_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count parseable, missing and malformed values in raw timestamp and numeric fields."""
    return quality.field_parse_stats(*read_staged_exports(spark, folder))


def link_overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of accounts whose exports share orders."""
    return linking.overlapping_exports(read_table(spark, folder, "order_history"))


def category_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each rule's matching lines, split into first matches and shadowed matches."""
    rule_table = read_table(spark, folder, "category_rules")
    return rule_review.rule_coverage(
        read_table(spark, folder, "order_history"), rule_table
    )


def category_rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Build a confusion matrix of rule-assigned categories against manual labels."""
    labels = read_table(spark, folder, "product_labels")
    return rule_review.rule_confusion_matrix(labels, read_rules(spark, folder))


def uncategorized_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent terms in product names that match no rule."""
    lines = read_table(spark, folder, "order_history")
    return rule_review.uncategorized_terms(lines, read_rules(spark, folder))
