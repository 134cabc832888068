"""Atomic publishing of multiple tables on a plain file system or object store.

Each run writes to a new folder under its target, then creates a commit marker in ``_published``
once all writes have finished. Readers use the latest committed folder, so they never see partial
output. Tables are never overwritten or deleted, so readers of older versions are unaffected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartledger.sources.filesystem import FileLock, join_path, create_marker, list_names
from cartledger.sources.tables import write_tables

_MARKERS, _CLAIMS = "_published", "_claims"

# The commit marker is written right after locking, so a lock this old was left by a crashed run.
ABANDONED_AFTER_SECONDS = 300


class ConcurrentRunError(RuntimeError):
    """Raised when another run has published, or is publishing, the same version of a target."""


def published_versions(spark: SparkSession, target: str) -> dict[int, str]:
    """Return a mapping of published version numbers to their folders, oldest first."""
    markers = list_names(spark, join_path(target, _MARKERS))
    return {
        int(name[1:].partition("-")[0]): join_path(target, name) for name in markers
    }


def current_version(spark: SparkSession, target: str) -> str:
    """Return the folder of the latest published version."""
    versions = published_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {target}")
    return versions[max(versions)]


@contextmanager
def new_version(
    spark: SparkSession, target: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version folder and publish it if the block exits without an error.

    Publishing requires a lock on the version number, so one of two concurrent runs will fail.
    """
    if number is None:
        number = max(published_versions(spark, target), default=-1) + 1
    version_name = f"v{number:010d}-{uuid4().hex[:12]}"
    yield join_path(target, version_name)
    with _acquire_version_lock(spark, target, number):
        if number in published_versions(spark, target):
            raise ConcurrentRunError(
                f"version {number} of {target} was published by another run"
            )
        create_marker(spark, join_path(join_path(target, _MARKERS), version_name))


def publish_tables(
    spark: SparkSession, target: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish tables as a new version of ``target`` and return DataFrames backed by its files."""
    with new_version(spark, target) as folder:
        return write_tables(spark, folder, tables)


def _acquire_version_lock(spark: SparkSession, target: str, number: int) -> FileLock:
    for attempt in count():
        lock = FileLock(
            spark, join_path(join_path(target, _CLAIMS), f"v{number:010d}.{attempt}")
        )
        if lock.take():
            return lock
        if lock.age_seconds() < ABANDONED_AFTER_SECONDS:
            raise ConcurrentRunError(
                f"another run is publishing version {number} of {target}"
            )
