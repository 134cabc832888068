"""Jobs that build or update a warehouse.

Categories come from the rules in ``folder``, or from the saved classifier specified by ``model``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.models.product_classifier import resolve_classifier, publish_model
from cartledger.operators.orders import with_order_refunds
from cartledger.plans import dashboard_data, load, load_files, publish, reload
from cartledger.queries.learning import LABEL_CUTOFF
from cartledger.sources.filesystem import join_path
from cartledger.sources.scratch import resolve_target
from cartledger.sources.tables import read_staged_exports, read_table
from cartledger.sources.versions import published_versions
from cartledger.sources.warehouse import Warehouse


def load_export_folders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    zone: str = DEFAULT_ZONE,
    model: str | None = None,
) -> DataFrame:
    """Load every account's uploaded CSV files and return the load status per account."""
    files = read_table(spark, folder, "export_files")
    target = resolve_target(spark, target, "warehouse")
    return load_files.load_export_files(
        files, resolve_classifier(spark, folder, model), target, zone
    )


def load_warehouse(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    zone: str = DEFAULT_ZONE,
    model: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from staged export rows and return the summary per account."""
    lines, refund_log = read_staged_exports(spark, folder)
    target = resolve_target(spark, target, "warehouse")
    return load.load_warehouse(
        lines, refund_log, resolve_classifier(spark, folder, model), target, zone
    )


def reload_accounts(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    zone: str = DEFAULT_ZONE,
    model: str | None = None,
) -> DataFrame:
    """Merge staged exports into ``target``, seeding it from the warehouse in ``folder`` if new."""
    target = resolve_target(spark, target, "warehouse")
    if not published_versions(spark, target):
        reload.import_warehouse(Warehouse.read(spark, folder), target)
    lines, refund_log = read_staged_exports(spark, folder)
    return reload.reload_accounts(
        lines, refund_log, resolve_classifier(spark, folder, model), target, zone
    )


def refresh_dashboards(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    zone: str = DEFAULT_ZONE,
    model: str | None = None,
    note: str = "",
) -> DataFrame:
    """Load staged exports, export them as JSON and return each dashboard's summary metrics."""
    lines, refund_log = read_staged_exports(spark, folder)
    classifier = resolve_classifier(spark, folder, model)
    target = resolve_target(spark, target, "refresh")
    return dashboard_data.refresh_dashboards(
        lines, refund_log, classifier, target, zone, note
    )


def load_with_learned_categories(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    zone: str = DEFAULT_ZONE,
    cutoff: date = LABEL_CUTOFF,
) -> DataFrame:
    """Train and save a classifier, load with it instead of rules, and return the loaded items."""
    target = resolve_target(spark, target, "learned_load")
    model_path = join_path(target, "classifier")
    warehouse_path = join_path(target, "warehouse")
    publish_model(read_table(spark, folder, "product_labels"), cutoff, model_path)
    load_warehouse(spark, folder, warehouse_path, zone, model_path)
    _, items, refunds = Warehouse.read(spark, warehouse_path)
    loaded_items = with_order_refunds(items, refunds).withColumnRenamed(
        "item_id", "line_id"
    )
    key_columns = "line_id", "account_id", "order_key"
    return loaded_items.select(
        *key_columns, "local_date", "total", "payment", "category", "order_refunded"
    )


def publish_from_exports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    zone: str = DEFAULT_ZONE,
    model: str | None = None,
    note: str = "demo data",
) -> DataFrame:
    """Load the uploaded CSV files, write each account's page, and return the page metrics."""
    files = read_table(spark, folder, "export_files")
    classifier = resolve_classifier(spark, folder, model)
    target = resolve_target(spark, target, "published")
    return publish.publish_export_files(files, classifier, target, note, zone)
