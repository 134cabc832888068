"""Scratch storage and caching that tolerate executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartledger.session import session_settings
from cartledger.sources.filesystem import TempFolder, join_path
from cartledger.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_UNCOMPRESSED = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

_log = logging.getLogger(__name__)
_scope: ContextVar[list[TempFolder]] = ContextVar("scratch_scope")
_folders: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartledger-"))
    return sc.getCheckpointDir()


def resolve_target(spark: SparkSession, target: str | None, job_name: str) -> str:
    """Return ``target`` if given, otherwise a unique path in the shared folder."""
    if target is None:
        target = join_path(shared_folder(spark), f"{job_name}-{uuid4().hex}")
        _log.info("writing %s to %s", job_name, target)
    return target


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to the shared folder and read them back to snapshot them and truncate lineage.

    The files are kept until ``release_materialized`` is called, the enclosing ``scratch_scope``
    exits, or the application ends.
    """
    spark = rows.sparkSession
    folder = TempFolder(spark, shared_folder(spark), "scratch")
    _scope.get([]).append(folder)
    materialized_df = write_table(rows, folder.path, "rows", partition_by)
    _folders[materialized_df] = folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the scratch folder backing a ``materialize`` result. No-op for other DataFrames."""
    if folder := _folders.pop(df, None):
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit. Intended for long-running jobs."""
    temp_folders: list[TempFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def cached(*frames: DataFrame, compress: bool = True) -> Iterator[None]:
    """Cache DataFrames within the ``with`` block. Lost partitions are recomputed from lineage.

    With ``compress`` enabled, Spark tries dictionary encoding on every column, which is wasted
    work for IDs and timestamps.
    """
    for df in frames:
        with session_settings(df.sparkSession, {} if compress else _UNCOMPRESSED):
            df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()
