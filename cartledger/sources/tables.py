"""Read and write Parquet tables at ``<folder>/<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartledger.concurrency import run_concurrently
from cartledger.functions.categories import RuleSet
from cartledger.sources.filesystem import join_path
from cartledger.sources.schemas import SCHEMAS

# Maximum input size per micro-batch, so that a backlog is processed in checkpointed increments.
BATCH_BYTES_SETTING = "spark.cartledger.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    nulls = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*nulls).limit(0)


def read_staged_exports(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw order lines and the refund log from ``folder``."""
    return read_table(spark, folder, "order_history"), read_table(
        spark, folder, "refund_details"
    )


def read_rules(spark: SparkSession, folder: str) -> RuleSet:
    """Build a ``RuleSet`` from the ``category_rules`` table in ``folder``."""
    return RuleSet.from_table(read_table(spark, folder, "category_rules"))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, the file source skips files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # It also rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write new tables concurrently and return DataFrames backed by the written files."""
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))
