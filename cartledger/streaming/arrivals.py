"""Streaming ingestion of export files, which can arrive days apart and in any order.

The status table tracks the two files currently selected for each account and their location in the
upload table. File contents are not copied because they contain addresses and card digits, so
uploads must be retained for as long as an account may still be reloaded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.functions.categories import RuleSet
from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.operators.export_files import (
    FILE_KINDS,
    LOADED,
    file_candidate,
    export_status,
)
from cartledger.operators.frames import union_by_name
from cartledger.operators.skew import HotKeys
from cartledger.plans.load import LOAD_MEASURES, get_max_keys, load_summary, offset_keys
from cartledger.plans.load_files import clean_export_files, number_exports
from cartledger.sources.schemas import SCHEMAS
from cartledger.sources.scratch import materialize
from cartledger.sources.tables import read_table, stream_table
from cartledger.sources.warehouse import TABLE_NAMES, Warehouse
from cartledger.streaming.store import (
    BATCH_NO,
    MicroBatch,
    TableStore,
    TableSpec,
    filter_by_hash_ranges,
    hash_columns,
)

WAITING = "waiting"

_LOADED_TABLES = ("orders", "items", "refunds")
_FILE_SCHEMA = """struct<
    file_path: string, file_id: bigint, missing_columns: string, blocks: int, location: string
>"""


def _filter_latest_loads(rows: DataFrame, store: TableStore) -> DataFrame:
    """Keep only the rows from each account's latest load."""
    loads = store.read("status", only=rows).select(
        "account_id", F.col("loaded_in").alias(BATCH_NO)
    )
    hot_keys = HotKeys.find(rows, ["account_id"])
    return hot_keys.join(rows, loads, "left_semi", also_on=[BATCH_NO]).select(
        rows.columns
    )


TABLES = {
    "status": TableSpec(
        f"""account_id bigint, status string, files bigint, last_received timestamp_ltz,
        items bigint, orders bigint, gross decimal(18,2), refunds bigint, refunded decimal(18,2),
        skipped bigint, loaded_in bigint, order_file {_FILE_SCHEMA}, refund_file {_FILE_SCHEMA}""",
        key=["account_id"],
    ),
    # Avoid the warehouse table names, or ``Warehouse.read`` would treat one batch as the full data.
    **{
        name: TableSpec(
            SCHEMAS[warehouse_name], key=["account_id"], thinned=_filter_latest_loads
        )
        for name, warehouse_name in zip(_LOADED_TABLES, TABLE_NAMES)
    },
    "highest_keys": TableSpec(
        "order_key bigint, item_id bigint, refund_id bigint",
        key=["order_key"],
        thinned=lambda rows, _: get_max_keys(rows).withColumn(BATCH_NO, F.lit(None)),
    ),
}

_SELECTED_FILE_COLUMNS = [kind.column for kind in FILE_KINDS]
_LOAD_RESULT_COLUMNS = [*LOAD_MEASURES, "loaded_in"]


def ingest_export_arrivals(
    spark: SparkSession,
    uploads_folder: str,
    rules: RuleSet,
    target: str,
    time_zone: str = DEFAULT_ZONE,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the ``export_files`` stream in ``uploads_folder`` and return each account's status.

    An account is loaded once it has both files, and reloaded whenever a better candidate arrives.
    """
    store = TableStore(spark, target, TABLES)
    uploads = stream_table(spark, uploads_folder, "export_files")
    location = F.col("_metadata.file_path").alias("location")
    arrivals = uploads.select(
        "account_id",
        F.lit(1).alias("files"),
        F.col("received_at").alias("last_received"),
        *(
            file_candidate(uploads, kind, location).alias(kind.column)
            for kind in FILE_KINDS
        ),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        existing_status = store.read("status", only=batch_df)
        accounts = number_exports(_merge_status(batch_df, existing_status))
        pending_accounts = accounts.filter(
            F.col("changed") & (F.col("status") == LOADED)
        )
        load_results = accounts.filter(~F.col("changed")).select(
            "account_id", *_LOAD_RESULT_COLUMNS
        )
        if not pending_accounts.isEmpty():
            files = _read_selected_uploads(
                read_table(spark, uploads_folder, "export_files"), pending_accounts
            )
            load_results = union_by_name(
                load_results,
                _load_accounts(files, pending_accounts, rules, time_zone, batch),
            )
        batch.write(
            "status",
            accounts.drop(*_LOAD_RESULT_COLUMNS).join(
                load_results, "account_id", "left"
            ),
        )

    store.follow(arrivals, process_batch, interval)
    status = store.read("status")
    return status.select(
        "account_id", "status", "files", "last_received", *LOAD_MEASURES
    )


def read_ingested_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Read each account's latest load from the tables written by ``ingest_export_arrivals``."""
    store = TableStore(spark, target, TABLES)
    return Warehouse(
        *(
            _filter_latest_loads(store.read(name), store).drop(BATCH_NO)
            for name in _LOADED_TABLES
        )
    )


def _merge_status(new_files: DataFrame, existing_status: DataFrame) -> DataFrame:
    """Merge new files into each account's status, setting ``changed`` if the selection differs."""
    selected_files = [F.min(column).alias(column) for column in _SELECTED_FILE_COLUMNS]
    previous_files = F.max(
        F.when(F.col("status").isNotNull(), F.struct(*_SELECTED_FILE_COLUMNS))
    )
    return (
        union_by_name(existing_status, new_files)
        .groupBy("account_id")
        .agg(
            F.sum("files").alias("files"),
            F.max("last_received").alias("last_received"),
            *(F.max(column).alias(column) for column in _LOAD_RESULT_COLUMNS),
            *selected_files,
            (~F.struct(*selected_files).eqNullSafe(previous_files)).alias("changed"),
        )
        .withColumn("status", export_status(incomplete=WAITING))
    )


def _read_selected_uploads(
    uploads: DataFrame, pending_accounts: DataFrame
) -> DataFrame:
    """Prune the upload table to the Parquet files that may contain a selected upload."""
    selected_files = pending_accounts.select(F.inline(F.array(*_SELECTED_FILE_COLUMNS)))
    pruned_uploads = filter_by_hash_ranges(
        uploads,
        hash_columns("_metadata.file_path"),
        selected_files.select(hash_columns("location")),
    )
    missing = selected_files.join(pruned_uploads, "file_id", "left_anti").first()
    if missing is not None:
        raise FileNotFoundError(
            f"upload {missing.file_id} is no longer in {missing.location}"
        )
    return pruned_uploads


def _load_accounts(
    files: DataFrame,
    pending_accounts: DataFrame,
    rules: RuleSet,
    time_zone: str,
    batch: MicroBatch,
) -> DataFrame:
    with clean_export_files(files, pending_accounts, rules, time_zone) as cleaned:
        new_tables = offset_keys(cleaned.warehouse, batch.store.read("highest_keys"))
        write_tasks = [
            partial(batch.write, name, df)
            for name, df in zip(_LOADED_TABLES, new_tables)
        ]
        written_tables = Warehouse(*run_concurrently(files.sparkSession, write_tasks))
        batch.write("highest_keys", get_max_keys(*written_tables))
        summary = materialize(
            load_summary(
                written_tables, cleaned.skipped, pending_accounts.select("account_id")
            )
        )
    return summary.withColumn("loaded_in", F.lit(batch.number))
