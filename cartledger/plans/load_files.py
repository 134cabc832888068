"""Build the warehouse directly from the CSV files of multiple exports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.functions.categories import Classifier
from cartledger.functions.dates import DEFAULT_ZONE
from cartledger.operators.export_files import (
    FILE_KINDS,
    LOADED,
    ORDER_FILE,
    REFUND_FILE,
    RecordSplitter,
    select_files,
    cut_texts,
    export_status,
    parse_selected_files,
    require_any_file,
)
from cartledger.operators.numbering import number_rows
from cartledger.plans.load import (
    CleanExports,
    clean_exports,
    load_summary,
    register_views,
    finalize_load,
)
from cartledger.sources.export_folders import ExportFolders
from cartledger.sources.scratch import cached, scratch_scope
from cartledger.sources.tables import write_tables
from cartledger.sources.versions import new_version

# Line IDs reserved per file. A file with this many records would be well over 100 GB.
_IDS_PER_FILE = 2**32


def load_export_folders(
    spark: SparkSession,
    source: str,
    target: str,
    classifier: Classifier,
    zone: str = DEFAULT_ZONE,
    account_id: int | None = None,
) -> DataFrame:
    """Run ``load_export_files`` on unzipped exports; see ``ExportFolders.list`` for the layout.

    Files are streamed, so they can be of any size. An export with a file that cannot be read is
    skipped as ``unreadable``. Folders that do not identify an account are listed in
    ``stray_folders``.
    """
    with scratch_scope():
        listing = ExportFolders.list(
            spark, source, [kind.name for kind in FILE_KINDS], account_id
        )
        return load_export_files(
            listing.files,
            classifier,
            target,
            zone,
            listing.cut,
            stray_folders=listing.strays,
        )


def load_export_files(
    files: DataFrame,
    classifier: Classifier,
    target: str,
    zone: str = DEFAULT_ZONE,
    cut: RecordSplitter = cut_texts,
    **reports: DataFrame,
) -> DataFrame:
    """Replace the warehouse at ``target`` and return each account's status and summary.

    An export with a missing file or header is skipped without blocking the others, and the reason
    is recorded in the published ``load_summary``. Raises if no export is found. ``reports`` are
    published alongside the tables.
    """
    require_any_file(files, *FILE_KINDS)
    with scratch_scope(), new_version(files.sparkSession, target) as folder:
        exports = number_exports(
            select_files(files).withColumn("status", export_status())
        )
        valid_exports = exports.filter(F.col("status") == LOADED)
        with clean_export_files(files, valid_exports, classifier, zone, cut) as cleaned:
            warehouse = cleaned.warehouse.write(folder, classifier.categories)
            metrics = load_summary(
                warehouse, cleaned.skipped, valid_exports.select("account_id")
            )
            results = exports.select("account_id", "status").join(
                metrics, "account_id", "left"
            )
            summary = finalize_load(warehouse, results, folder)
        write_tables(files.sparkSession, folder, reports)
    register_views(warehouse)
    return summary


def number_exports(exports: DataFrame) -> DataFrame:
    """Add ``export_no``, a row number by account ID that defines the logical read order."""
    return number_rows(exports, "export_no", ["account_id"])


@contextmanager
def clean_export_files(
    files: DataFrame,
    exports: DataFrame,
    classifier: Classifier,
    zone: str = DEFAULT_ZONE,
    cut: RecordSplitter = cut_texts,
) -> Iterator[CleanExports]:
    """Run ``clean_exports`` on the files selected in ``exports``, parsing each file once.

    ``exports`` must have been numbered by ``number_exports``.
    """
    line_id = F.col("export_no") * _IDS_PER_FILE + F.col("record_no")
    lines = parse_selected_files(files, exports, ORDER_FILE, cut, "export_no")
    refund_log = parse_selected_files(files, exports, REFUND_FILE, cut)
    with (
        cached(refund_log),
        clean_exports(
            lines.withColumn("line_id", line_id), refund_log, classifier, zone
        ) as cleaned,
    ):
        yield cleaned
