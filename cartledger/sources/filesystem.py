"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import time
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically even on object stores."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Look up a setting in the session config, falling back to the Hadoop configuration."""
    return spark.conf.get(name, None) or spark._jsc.hadoopConfiguration().get(name)


class FileLock:
    """A lock file that only one run can hold. Exiting the ``with`` block releases it."""

    def __init__(self, spark: SparkSession, path: str):
        self._filesystem, self._location = _resolve_hadoop_path(spark, path)

    def take(self) -> bool:
        """Try to acquire the lock by creating its file, and return whether that succeeded."""
        filesystem = self._filesystem
        hadoop_path = self._location
        if filesystem.getUri().getScheme() == "file":
            # Hadoop's local file system does a non-atomic check-then-create, so use java.io.File.
            filesystem.mkdirs(hadoop_path.getParent())
            return filesystem.pathToFile(hadoop_path).createNewFile()
        try:
            return filesystem.createNewFile(hadoop_path)
        except Py4JJavaError:
            if filesystem.exists(hadoop_path):
                return False
            raise

    def age_seconds(self) -> float:
        """Return how long the lock has been held, or 0 if it has already been released."""
        folder = self._location.getParent()
        name = self._location.getName()
        matches = (
            s
            for s in self._filesystem.listStatus(folder)
            if s.getPath().getName() == name
        )
        return next(
            (time.time() - status.getModificationTime() / 1000 for status in matches), 0
        )

    def __enter__(self) -> FileLock:
        return self

    def __exit__(self, *_: object) -> None:
        self._filesystem.delete(self._location, False)


class TempFolder:
    """A uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join_path(parent, f"{prefix}-{uuid4().hex}")
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
