"""File system access from Python tasks, for I/O that Spark's readers and writers cannot do."""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import quote

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import SparkSession

from cartledger.sources.filesystem import hadoop_setting, qualify_path
from cartledger.workers import ship_package

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.assumed.role.arn": "role_arn",
}


@dataclass(frozen=True)
class TaskFolder:
    """A folder URI, with the session's endpoint and credentials for S3 access."""

    uri: str
    options: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> TaskFolder:
        """Build a ``TaskFolder`` and ship this package to the executors so tasks can import it."""
        ship_package(spark)
        settings = {
            option: hadoop_setting(spark, name) for name, option in _S3_OPTIONS.items()
        }
        options = {name: value for name, value in settings.items() if value}
        return cls(qualify_path(spark, folder), options)

    def open(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and the folder's path within it."""
        if self.uri.startswith("s3a://"):
            return S3FileSystem(**self.options), self.uri.removeprefix("s3a://")
        return FileSystem.from_uri(quote(self.uri, safe=":/@"))
