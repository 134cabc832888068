"""Tests for version publishing and scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from cartledger.sources import versions
from cartledger.sources.filesystem import exists
from cartledger.sources.scratch import cached, materialize, scratch_scope, shared_folder
from cartledger.sources.task_files import TaskFolder
from cartledger.sources.versions import (
    ConcurrentRunError,
    current_version,
    new_version,
    publish_tables,
)
from tests.support import read_rows, override_setting, stopped_at


def test_readers_see_latest_committed_version(spark, target):
    def publish(value):
        tables = {name: spark.range(value, value + 1) for name in ("a", "b")}
        return publish_tables(spark, target, tables)

    def read_current_tables():
        return [read_rows(current_version(spark, target), name) for name in ("a", "b")]

    with stopped_at(versions, "create_marker"):
        publish(0)
    with pytest.raises(FileNotFoundError):
        read_current_tables()
    first_snapshot = publish(1)
    with stopped_at(versions, "create_marker"):
        publish(2)
    assert read_current_tables() == [[{"id": 1}]] * 2
    publish(3)
    assert read_current_tables() == [[{"id": 3}]] * 2
    assert first_snapshot["a"].first().id == 1


def test_slower_of_two_concurrent_runs_fails(spark, target):
    with pytest.raises(ConcurrentRunError), new_version(spark, target):
        with new_version(spark, target) as committed_version:
            pass
    assert current_version(spark, target) == committed_version


def test_concurrent_run_cannot_commit_between_conflict_check_and_marker(
    spark, target, monkeypatch
):
    create_marker = versions.create_marker

    def create_marker_after_concurrent_run(*args):
        monkeypatch.setattr(versions, "create_marker", create_marker)
        with pytest.raises(ConcurrentRunError), new_version(spark, target):
            pass
        create_marker(*args)

    monkeypatch.setattr(versions, "create_marker", create_marker_after_concurrent_run)
    with new_version(spark, target) as first_version:
        pass
    assert current_version(spark, target) == first_version


def test_stale_lock_from_crashed_run_expires(spark, target):
    lock_file = Path(target, "_claims", "v0000000000.0")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (1e9, 1e9))
    with new_version(spark, target) as version_dir:
        pass
    assert current_version(spark, target) == version_dir


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    [unscoped_file] = materialize(spark.range(0, 5, numPartitions=1)).inputFiles()
    with scratch_scope():
        [scoped_file] = materialize(spark.range(0, 5, numPartitions=1)).inputFiles()
    assert (exists(spark, unscoped_file), exists(spark, scoped_file)) == (True, False)


def test_tasks_inherit_session_s3_endpoint(spark, target):
    with override_setting(spark, "fs.s3a.endpoint", "https://store.invalid"):
        assert (
            TaskFolder.of(spark, target).options["endpoint_override"]
            == "https://store.invalid"
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    df = spark.range(7)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory
