"""End-to-end pipeline from raw exports to published dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.functions.categories import Classifier
from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.functions.money import sum_counts, money_sum, to_cents
from cartledger.operators.export_files import LOADED
from cartledger.plans.load_files import load_export_files, load_export_folders
from cartledger.plans.pages import publish_pages, read_pages
from cartledger.sources.filesystem import join_path
from cartledger.sources.versions import current_version
from cartledger.sources.warehouse import Warehouse

PUBLISHED, NO_ITEMS = "published", "no_items"

_WAREHOUSE, _SITE = "warehouse", "site"


def publish_export_folders(
    spark: SparkSession,
    source: str,
    target: str,
    classifier: Classifier,
    note: str = "",
    zone: str = DEFAULT_ZONE,
    account_id: int | None = None,
) -> DataFrame:
    """Like ``publish_export_files``, but read unzipped exports with ``load_export_folders``."""
    warehouse_path = join_path(target, _WAREHOUSE)
    load_summary = load_export_folders(
        spark, source, warehouse_path, classifier, zone, account_id
    )
    return _publish(load_summary, classifier, target, note)


def publish_export_files(
    files: DataFrame,
    classifier: Classifier,
    target: str,
    note: str = "",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Load exports into ``<target>/warehouse`` and write pages with ``note`` to ``<target>/site``.

    Returns each account's status: its export's rejection reason, ``no_items`` or ``published``.
    Published accounts also include the page path relative to ``target`` and the metrics read back
    from that page. A failed load raises before any page is written.
    """
    load_summary = load_export_files(
        files, classifier, join_path(target, _WAREHOUSE), zone
    )
    return _publish(load_summary, classifier, target, note)


def _publish(
    load_summary: DataFrame, classifier: Classifier, target: str, note: str
) -> DataFrame:
    spark = load_summary.sparkSession
    site_path = join_path(target, _SITE)
    _, items, refunds = Warehouse.read(spark, join_path(target, _WAREHOUSE))
    pages = publish_pages(items, refunds, classifier.categories, site_path, note)
    version = current_version(spark, site_path)
    page_path = F.concat(F.lit(f"{_SITE}/{version.rpartition('/')[2]}/"), "page").alias(
        "page"
    )
    page_metrics = pages.select("account_id", page_path).join(
        _summarize_pages(read_pages(spark, site_path)), "account_id"
    )
    status = (
        F.when(F.col("status") != LOADED, F.col("status"))
        .when(F.col("items") > 0, PUBLISHED)
        .otherwise(NO_ITEMS)
    )
    return load_summary.select("account_id", status.alias("status")).join(
        page_metrics, "account_id", "left"
    )


def _summarize_pages(page_rows: DataFrame) -> DataFrame:
    """Aggregate the output of ``read_pages`` into all-time metrics per account."""
    label_totals = page_rows.groupBy("account_id", "facet", "label").agg(
        F.sum("count").alias("count"),
        money_sum(F.col("cents").cast("decimal(20,0)") / 100).alias("amount"),
        F.min("day").alias("date_from"),
        F.max("day").alias("date_to"),
    )

    def when_facet(facet: str, value: Column) -> Column:
        return F.when(F.col("facet") == facet, value)

    def top_label(facet: str, measure: Column) -> Column:
        return F.min(when_facet(facet, F.struct(-measure, label)))["label"].alias(
            f"top_{facet}"
        )

    label = F.col("label")
    count = F.col("count")
    amount = F.col("amount")
    gross = money_sum(when_facet("category", amount))
    refunded = money_sum(when_facet("refund", amount))
    return label_totals.groupBy("account_id").agg(
        F.max(when_facet("note", label)).alias("note"),
        F.min(when_facet("category", F.col("date_from"))).alias("date_from"),
        F.max(when_facet("category", F.col("date_to"))).alias("date_to"),
        sum_counts(when_facet("category", count)).alias("items"),
        # Count each order once: its first day has a null label, later days reference an earlier day.
        sum_counts(when_facet("order", F.when(label.isNull(), count))).alias("orders"),
        gross.alias("gross"),
        sum_counts(when_facet("reason", count)).alias("refunds"),
        refunded.alias("refunded"),
        to_cents(gross - refunded).alias("net"),
        top_label("category", amount),
        top_label("payment", count),
    )
