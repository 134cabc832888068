"""Exactly-once appends and upserts from a stream into Parquet tables.

Each micro-batch atomically commits its changes to all tables as one version, numbered by batch ID.
A batch that Spark replays after a restart is either already committed and skipped, or rerun in full.

A batch's cost scales with the data it touches. Rows are sorted by key hash, so looking up a few
keys reads only a few Parquet pages. Versions are merged by tiered compaction, so the number of
versions a reader opens and the number of times a row is rewritten both grow logarithmically.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartledger.operators.skew import HotKeys
from cartledger.session import ROCKSDB_STATE_SETTINGS, session_settings
from cartledger.sources.filesystem import join_path
from cartledger.sources.scratch import cached, materialize, scratch_scope
from cartledger.sources.tables import empty_table, table_path, write_table
from cartledger.sources.versions import new_version, published_versions

# Column that records the batch that first wrote each row.
BATCH_NO = "batch_no"

# Number of same-tier versions that are compacted into one. Readers depend on this value, so it
# must not change while a target is in use.
COMPACT_EVERY = 4

_KEY_HASH = "slot"
# A lookup filters on at most 2^6 hash ranges.
_RANGE_BITS = 6


class TableSpec(NamedTuple):
    """A table's schema and lookup ``key``.

    Rows are upserted by key unless ``thinned`` is set. In that case rows are appended, and
    ``thinned`` is called during compaction to drop obsolete rows.
    """

    schema: str
    key: Sequence[str]
    thinned: Callable[[DataFrame, TableStore], DataFrame] | None = None


class TableStore:
    """The tables of one streaming job, stored under ``target`` alongside the job's checkpoint."""

    def __init__(
        self, spark: SparkSession, target: str, tables: Mapping[str, TableSpec]
    ):
        self.spark = spark
        self.target = target
        self.tables = tables

    def read(
        self, name: str, only: DataFrame | None = None, since: int = 0
    ) -> DataFrame:
        """Read a table's current rows, including ``batch_no``, from batch ``since`` onward.

        If ``only`` is given, read just the rows whose key appears in it.
        """
        schema, key, prune_fn = self.tables[name]
        versions = published_versions(self.spark, self.target)
        latest = max(versions, default=-1)
        read_schema = f"{schema}, {BATCH_NO} long"
        paths = [
            table_path(versions[number], name)
            for number in _covering_versions(since, latest)
        ]
        if not paths:
            return empty_table(self.spark, read_schema)
        df = self.spark.read.schema(f"{read_schema}, {_KEY_HASH} int").parquet(*paths)
        if only is not None:
            lookup_keys = only.select(*key).distinct()
            candidates = filter_by_hash_ranges(
                df, F.col(_KEY_HASH), lookup_keys.select(hash_columns(*key))
            )
            hot_keys = HotKeys.find(candidates, key) if prune_fn else HotKeys(key)
            df = hot_keys.join(candidates, lookup_keys, "left_semi").select(df.columns)
        return (
            df if prune_fn or len(paths) == 1 else _get_latest_records(df, key)
        ).drop(_KEY_HASH)

    def follow(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, MicroBatch], object],
        interval: str | None = None,
    ) -> None:
        """Call ``process_batch`` on each micro-batch's new or updated rows; see ``run_stream``."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in published_versions(self.spark, self.target):
                # Already committed, but consume the batch as the state store may still need it.
                batch_df.write.format("noop").mode("append").save()
                return
            with new_version(
                self.spark, self.target, batch_id
            ) as folder, scratch_scope():
                batch = MicroBatch(self, batch_id, folder)
                with cached(batch_df):
                    process_batch(batch_df, batch)
                for name in self.tables.keys() - batch.written:
                    batch.write(name, empty_table(self.spark, self.tables[name].schema))

        writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
        run_stream(stream.sparkSession, writer, self.target, interval)


class MicroBatch:
    """The writes of one micro-batch, invisible to ``TableStore.read`` until the batch commits."""

    def __init__(self, store: TableStore, number: int, folder: str):
        self.store = store
        self.number = number
        self.folder = folder
        self.written: set[str] = set()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Append or upsert rows and read them back. Call at most once per table per batch."""
        schema, key, prune_fn = self.store.tables[name]
        columns = [F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)]
        df = df.select(*columns, F.lit(self.number).cast("long").alias(BATCH_NO))
        if _version_span(self.number) > 1:
            existing_df = self.store.read(
                name, since=self.number + 1 - _version_span(self.number)
            )
            merged_df = df.unionByName(
                prune_fn(existing_df, self.store) if prune_fn else existing_df
            )
            df = materialize(
                merged_df if prune_fn else _get_latest_records(merged_df, key)
            )
            df = df.repartitionByRange(hash_columns(*key), F.hash(*df.columns))
        self.written.add(name)
        sorted_df = df.withColumn(_KEY_HASH, hash_columns(*key)).sortWithinPartitions(
            _KEY_HASH
        )
        written_df = write_table(sorted_df, self.folder, name)
        return written_df.filter(F.col(BATCH_NO) == self.number).drop(_KEY_HASH)


def hash_columns(*columns: str) -> Column:
    """Return a 32-bit hash of the columns, cast to strings so that numeric width is irrelevant."""
    return F.hash(*(F.col(name).cast("string") for name in columns))


def filter_by_hash_ranges(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> DataFrame:
    """Keep rows whose ``key_hash`` may be in ``lookup_hashes``, using a pushed-down predicate.

    Only the bounds of a fixed number of ranges are collected to the driver. With few hashes, the
    bounds are the hashes themselves; with very many, the ranges cover all rows.
    """
    ranges = lookup_hashes.toDF(_KEY_HASH).groupBy(
        F.shiftright(_KEY_HASH, 32 - _RANGE_BITS)
    )
    bounds = ranges.agg(F.min(_KEY_HASH), F.max(_KEY_HASH)).collect()
    predicate = " OR ".join(
        f"(_slot >= {low} AND _slot <= {high})" for _, low, high in sorted(bounds)
    )
    return df.withColumn("_slot", key_hash).filter(predicate or "false").drop("_slot")


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: str,
    interval: str | None = None,
) -> None:
    """Resume from the checkpoint under ``target`` and process all available data.

    Given an ``interval`` such as ``"5 minutes"``, keep running on that trigger instead of returning.
    State is stored on disk in RocksDB unless the session is configured otherwise.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    settings = {
        name: spark.conf.get(name, value)
        for name, value in ROCKSDB_STATE_SETTINGS.items()
    }
    with session_settings(spark, settings):
        query = writer.trigger(**trigger).start(
            checkpointLocation=join_path(target, "_progress")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _version_span(number: int) -> int:
    """Return the number of batches a version covers.

    This is the largest power of ``COMPACT_EVERY`` that divides ``number + 1``.
    """
    span = 1
    while (number + 1) % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span


def _covering_versions(first_batch: int, last_batch: int) -> Iterator[int]:
    """Yield the versions that cover ``first_batch`` through ``last_batch``, newest first."""
    while last_batch >= first_batch:
        yield last_batch
        last_batch -= _version_span(last_batch)


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(BATCH_NO)))
    return df.withColumn("_age", row_number).filter(F.col("_age") == 1).drop("_age")
