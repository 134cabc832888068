"""Distribute this package so that Python workers on the executors can import it."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from cartledger.sources.filesystem import TempFolder, join_path, create_file
from cartledger.sources.scratch import shared_folder

_ARCHIVE = "cartledger-workers.zip"
_shipping = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's sources and send them to the executors, once per application.

    No-op if the package runs from an archive, since it was already submitted with the job.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        path = join_path(TempFolder(spark, shared_folder(spark), "code").path, _ARCHIVE)
        create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
