"""Export the warehouse as dashboard JSON, either standalone or after a load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.functions.categories import Classifier
from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.functions.key_sets import bitmap_word_index, bitmap_count_distinct
from cartledger.functions.money import sum_counts, money_sum, to_cents
from cartledger.operators import dashboard_json
from cartledger.operators.dashboard_json import DOCUMENT_SCHEMA, ITEM, PART_ROWS
from cartledger.plans.load import load_warehouse
from cartledger.sources.filesystem import join_path, exists
from cartledger.sources.versions import current_version, new_version
from cartledger.sources.warehouse import Warehouse


def export_dashboard_data(
    items: DataFrame,
    refunds: DataFrame,
    target: str,
    note: str = "",
    part_rows: int = PART_ROWS,
    row_counts: DataFrame | None = None,
) -> None:
    """Replace the export at ``target`` with JSON Lines files, one document per line.

    Pass the summary of the load that wrote the tables as ``row_counts`` to avoid recounting rows.
    """
    metadata = {
        "generated": date.today().isoformat(),
        "timezone": "local",
        "note": note,
    }
    documents = dashboard_json.encode(items, refunds, metadata, part_rows, row_counts)
    with new_version(items.sparkSession, target) as folder:
        documents.write.partitionBy("split").json(folder)


def read_dashboard_data(spark: SparkSession, target: str) -> DataFrame:
    """Decode the current export. Only accounts that are split into parts need a shuffle."""
    folder = current_version(spark, target)
    documents = (
        spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(folder)
    )
    entries = dashboard_json.decode_self_contained_documents(
        documents.filter(~F.col("split"))
    )
    if exists(spark, join_path(folder, "split=true")):
        entries = entries.union(
            dashboard_json.decode_split_documents(documents.filter("split"))
        )
    return entries


def refresh_dashboards(
    lines: DataFrame,
    refund_log: DataFrame,
    classifier: Classifier,
    target: str,
    zone: str = DEFAULT_ZONE,
    note: str = "",
) -> DataFrame:
    """Load ``<target>/warehouse`` and export it to ``<target>/dashboard_data``.

    Returns the initial dashboard metrics, computed from the written export. A failed load raises
    before the export starts, so dashboards keep their previous data.
    """
    spark = lines.sparkSession
    warehouse_target = join_path(target, "warehouse")
    export_target = join_path(target, "dashboard_data")
    summary = load_warehouse(lines, refund_log, classifier, warehouse_target, zone)
    _, items, refunds = Warehouse.read(spark, warehouse_target)
    export_dashboard_data(items, refunds, export_target, note, row_counts=summary)
    return compute_initial_figures(read_dashboard_data(spark, export_target))


def compute_initial_figures(entries: DataFrame) -> DataFrame:
    """Compute each account's initial dashboard metrics from ``read_dashboard_data`` entries.

    All facets are aggregated in a single pass, so the JSON is parsed only once.
    """
    item_facets = F.lit(["order", "category", "payment"])
    facets = F.when(F.col("kind") == ITEM, item_facets).otherwise(F.lit(["reason"]))

    def when_facet(facet: str, value: Column) -> Column:
        return F.when(F.col("facet") == facet, value)

    label = when_facet("payment", F.col("payment")).when(
        F.col("facet") != "order", F.col("name")
    )
    word_index = when_facet("order", bitmap_word_index(F.col("order_key")))
    facet_totals = (
        entries.withColumn("facet", F.explode(facets))
        .groupBy("account_id", "facet", label.alias("label"), word_index.alias("word"))
        .agg(
            F.count("*").alias("rows"),
            bitmap_count_distinct(F.col("order_key")).alias("orders"),
            money_sum("amount").alias("amount"),
            F.min("local_date").alias("date_from"),
            F.max("local_date").alias("date_to"),
        )
    )

    def get_top_label(facet: str, measure: Column) -> Column:
        return F.min(when_facet(facet, F.struct(-measure, "label")))["label"].alias(
            f"top_{facet}"
        )

    row_count, amount = F.col("rows"), F.col("amount")
    gross = money_sum(when_facet("order", amount))
    refunded = money_sum(when_facet("reason", amount))
    return facet_totals.groupBy("account_id").agg(
        F.min("date_from").alias("date_from"),
        F.max("date_to").alias("date_to"),
        sum_counts(when_facet("order", row_count)).alias("items"),
        sum_counts(when_facet("order", F.col("orders"))).alias("orders"),
        gross.alias("gross"),
        refunded.alias("refunded"),
        to_cents(gross - refunded).alias("net"),
        get_top_label("category", amount),
        get_top_label("payment", row_count),
        get_top_label("reason", row_count),
    )
