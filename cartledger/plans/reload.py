"""Incrementally merge new exports into an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.functions.categories import Classifier
from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.operators.frames import union_by_name
from cartledger.operators.skew import HotKeys
from cartledger.plans.load import (
    clean_exports,
    table_measures,
    union_tables,
    offset_keys,
)
from cartledger.sources.scratch import materialize, scratch_scope
from cartledger.sources.tables import write_table
from cartledger.sources.versions import current_version, new_version
from cartledger.sources.warehouse import TABLE_KEYS, BucketManifest, Warehouse


def import_warehouse(warehouse: Warehouse, target: str) -> None:
    """Publish a copy of externally built tables, without cleaning, as a baseline for reloads."""
    with new_version(warehouse.orders.sparkSession, target) as version_dir:
        warehouse.write(version_dir)


def reload_accounts(
    lines: DataFrame,
    log: DataFrame,
    classifier: Classifier,
    target: str,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Replace all rows for the accounts in ``lines``, preserving other accounts' rows and keys.

    Only the affected buckets are rewritten; the new version references existing files for the
    rest. The version is published atomically, so readers never see a partially replaced account.
    Returns the action taken for each account, with its counts and sums after the reload.
    """
    spark = lines.sparkSession
    with (
        scratch_scope(),
        new_version(spark, target) as version_dir,
        clean_exports(lines, log, classifier, zone) as cleaned,
    ):
        manifest = BucketManifest.of_version(spark, current_version(spark, target))
        if manifest is None:
            raise ValueError(
                f"{target} is not laid out by account; pass it to import_warehouse"
            )
        incoming_ids = materialize(cleaned.senders.distinct())
        affected_buckets = {
            bucket
            for (bucket,) in incoming_ids.select(manifest.of_row).distinct().collect()
        }
        stored = manifest.open(spark, target)
        affected_tables = manifest.only(affected_buckets).open(spark, target)
        account_stats = materialize(_stored_account_stats(stored))
        affected_stats = account_stats.filter(manifest.of_row.isin(affected_buckets))
        hot_keys = HotKeys.among(affected_stats, ["account_id"], size=F.col("rows"))
        tables = (
            hot_keys.join(old, incoming_ids, "left_anti")
            .select(old.columns)
            .union(new.select(old.columns))
            for old, new in zip(
                affected_tables, offset_keys(cleaned.warehouse, account_stats)
            )
        )
        unchanged_manifest = manifest.only(
            set(range(manifest.count)) - affected_buckets
        )
        merged = Warehouse(*tables).write(
            version_dir, classifier.categories, beside=unchanged_manifest
        )
        return write_table(
            _reload_summary(account_stats, merged, incoming_ids),
            version_dir,
            "reload_summary",
        )


def _stored_account_stats(stored: Warehouse) -> DataFrame:
    """Return each account's row count (``rows``) and maximum key values across the three tables."""
    max_keys = (F.max(key).alias(key) for key in TABLE_KEYS)
    return (
        union_by_name(*stored)
        .groupBy("account_id")
        .agg(F.count("*").alias("rows"), *max_keys)
    )


def _reload_summary(
    accounts: DataFrame, merged: Warehouse, incoming_ids: DataFrame
) -> DataFrame:
    combined = union_by_name(
        union_tables(merged),
        accounts.select("account_id", F.lit(True).alias("was_stored")),
        incoming_ids.withColumn("sent", F.lit(True)),
    )
    action = (
        F.when(F.count("sent") == 0, "kept")
        .when(F.count("was_stored") > 0, "replaced")
        .otherwise("added")
    )
    return combined.groupBy("account_id").agg(action.alias("action"), *table_measures())
