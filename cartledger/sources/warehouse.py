"""Warehouse tables of anonymized orders, items and refunds, bucketed by account."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.sources.filesystem import (
    join_path,
    create_file,
    exists,
    list_names,
    read_file,
)
from cartledger.sources.schemas import SCHEMAS
from cartledger.sources.tables import empty_table, read_rules, read_table, table_path
from cartledger.sources.versions import current_version, published_versions

TABLE_NAMES = ("wh_orders", "wh_items", "wh_refunds")
TABLE_KEYS = ("order_key", "item_id", "refund_id")

# Number of account buckets that a full load creates. A reload rewrites whole buckets.
BUCKETS_SETTING = "spark.cartledger.accountBuckets"

_DATE_COLUMNS = ("order_date", "local_date", "refund_date")
_MANIFEST = "_buckets.json"


class BucketManifest(NamedTuple):
    """A version's manifest, mapping each table and bucket to the version that last wrote it.

    ``categories`` lists every category that the classifiers used in its loads can assign.
    """

    count: int
    writers: dict[str, dict[str, str]]
    categories: Sequence[str] = ()

    @classmethod
    def of_version(cls, spark: SparkSession, folder: str) -> BucketManifest | None:
        """Read a version's manifest, or return None for a plain folder of tables."""
        path = join_path(folder, _MANIFEST)
        return (
            cls(**json.loads(read_file(spark, path))) if exists(spark, path) else None
        )

    @classmethod
    def unwritten(cls, spark: SparkSession) -> BucketManifest:
        """Create an empty manifest, with one bucket per shuffle partition by default."""
        count = spark.conf.get(
            BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(int(count), {name: {} for name in TABLE_NAMES})

    @property
    def of_row(self) -> Column:
        """Column expression that computes a row's bucket from its ``account_id``."""
        return F.pmod("account_id", F.lit(self.count))

    def only(self, bucket_ids: Collection[int]) -> BucketManifest:
        """Return a copy of the manifest restricted to the given buckets."""
        selected = set(map(str, bucket_ids))
        writers = {
            table: {
                bucket: version
                for bucket, version in versions.items()
                if bucket in selected
            }
            for table, versions in self.writers.items()
        }
        return self._replace(writers=writers)

    def open(self, spark: SparkSession, target: str) -> Warehouse:
        """Read the warehouse tables from this manifest's buckets under ``target``."""

        def read_buckets(name: str) -> DataFrame:
            paths = [
                join_path(
                    table_path(join_path(target, version), name), f"bucket={bucket}"
                )
                for bucket, version in self.writers[name].items()
            ]
            reader = spark.read.schema(SCHEMAS[name])
            return (
                reader.parquet(*paths) if paths else empty_table(spark, SCHEMAS[name])
            )

        return Warehouse(*map(read_buckets, TABLE_NAMES))


class Warehouse(NamedTuple):
    """The three warehouse tables in ``TABLE_NAMES`` order, with ``order_key`` as the join key."""

    orders: DataFrame
    items: DataFrame
    refunds: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, account_id: int | None = None
    ) -> Warehouse:
        """Read a plain folder of tables, a specific version, or a load target's current version.

        If ``account_id`` is given, return only that account's rows and scan only its bucket.
        """
        folder = _resolve_version_folder(spark, folder)
        manifest = BucketManifest.of_version(spark, folder)
        if manifest is None:
            tables = cls(*(read_table(spark, folder, name) for name in TABLE_NAMES))
        else:
            if account_id is not None:
                manifest = manifest.only([account_id % manifest.count])
            tables = manifest.open(spark, folder.rstrip("/").rpartition("/")[0])
        if account_id is None:
            return tables
        return cls(*(df.filter(F.col("account_id") == account_id) for df in tables))

    def write(
        self,
        folder: str,
        categories: Sequence[str] = (),
        beside: BucketManifest | None = None,
    ) -> Warehouse:
        """Write the tables to a new version folder and return a warehouse backed by that version.

        Rows are rebalanced by bucket, so adaptive query execution can split large buckets, and
        sorted by account and date, so Parquet statistics enable data skipping. The new version
        inherits the buckets in ``beside`` unchanged; no row may belong to one of those buckets.
        """
        spark = self.orders.sparkSession
        version = folder.rpartition("/")[2]
        base = beside or BucketManifest.unwritten(spark)

        def write_buckets(name: str, df: DataFrame, date_column: str) -> dict[str, str]:
            path = table_path(folder, name)
            bucketed_df = df.withColumn("bucket", base.of_row).hint(
                "rebalance", "bucket"
            )
            sorted_df = bucketed_df.sortWithinPartitions(
                "bucket", "account_id", date_column
            )
            sorted_df.write.partitionBy("bucket").parquet(path)
            written_buckets = (
                entry.partition("bucket=")[2] for entry in list_names(spark, path)
            )
            return base.writers[name] | dict.fromkeys(
                filter(None, written_buckets), version
            )

        write_tasks = [
            partial(write_buckets, *args)
            for args in zip(TABLE_NAMES, self, _DATE_COLUMNS)
        ]
        writers = dict(zip(TABLE_NAMES, run_concurrently(spark, write_tasks)))
        manifest = BucketManifest(
            base.count, writers, sorted({*base.categories, *categories})
        )
        create_file(
            spark, join_path(folder, _MANIFEST), json.dumps(manifest._asdict()).encode()
        )
        return Warehouse.read(spark, folder)


def known_categories(spark: SparkSession, folder: str) -> Sequence[str]:
    """Return a warehouse's possible categories from its manifest, or else its folder's rules."""
    manifest = BucketManifest.of_version(spark, _resolve_version_folder(spark, folder))
    return manifest.categories if manifest else read_rules(spark, folder).categories


def _resolve_version_folder(spark: SparkSession, folder: str) -> str:
    return (
        current_version(spark, folder) if published_versions(spark, folder) else folder
    )
