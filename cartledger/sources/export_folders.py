"""List and read unzipped exports from a file system on the executors.

Spark's built-in file listing is unsuitable: it collects all paths on the driver, and skips empty
files and folders whose names start with a dot or an underscore.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cartledger.functions.csv_text import MAX_RECORD_BYTES, stream_records
from cartledger.sources.filesystem import exists
from cartledger.sources.scratch import materialize
from cartledger.sources.task_files import TaskFolder

_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "account_id": pa.int64(),
        "file_path": pa.string(),
        "file_bytes": pa.int64(),
        "file_text": pa.string(),
    }
)
_ACCOUNT_FOLDER_PATTERN = re.compile(r"(?:account_id=)?(-?[0-9]+)")
_BATCH_ROWS, _BATCH_CHARS = 10_000, 4 * 2**20


@dataclass(frozen=True)
class ExportFolders:
    """A recursive listing of the export files under a source folder.

    ``files`` mirrors the ``export_files`` table, but ``file_text`` holds only the header record,
    or null if the file cannot be read. ``strays`` lists folders whose names have no valid account ID.
    """

    source: TaskFolder
    files: DataFrame
    strays: DataFrame

    @classmethod
    def list(
        cls,
        spark: SparkSession,
        source: str,
        file_names: Sequence[str],
        account_id: int | None = None,
    ) -> ExportFolders:
        """List each export in an executor task, opening only files named in ``file_names``.

        ``source`` contains one folder per account, named ``417`` or ``account_id=417``. If
        ``account_id`` is given, ``source`` is that account's export folder instead.
        """
        if not exists(spark, source):
            raise FileNotFoundError(f"no export found: {source} does not exist")
        source_folder = TaskFolder.of(spark, source)

        def find_exports(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            single_export = [{"folder": "", "account_id": account_id}]
            yield from _to_record_batches(
                _list_exports(*source_folder.open())
                if account_id is None
                else single_export
            )

        def find_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs_and_root = source_folder.open()
            exports = (export for batch in batches for export in batch.to_pylist())
            yield from _to_record_batches(
                row
                for e in exports
                for row in _list_export_files(*fs_and_root, e, file_names)
            )

        schema = from_arrow_schema(_LISTING_SCHEMA)
        num_partitions = spark.sparkContext.defaultParallelism
        exports = spark.range(0, 1, numPartitions=1).mapInArrow(find_exports, schema)
        listing = materialize(
            exports.repartition(num_partitions, "folder").mapInArrow(find_files, schema)
        )
        is_missing_account = F.col("account_id").isNull()
        files = listing.where(~is_missing_account).withColumn(
            "file_id", F.xxhash64("folder", "file_path")
        )
        return cls(
            source_folder, files, listing.where(is_missing_account).select("folder")
        )

    def cut(self, files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Stream each file into rows of ``passthrough_cols``, ``record_no`` and ``record``."""
        source_folder = self.source

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = source_folder.open()
            for batch in batches:
                for row_index, file in enumerate(
                    batch.select(["folder", "file_path"]).to_pylist()
                ):
                    offset = 0
                    for chunk in _chunk_records(
                        _read_records(
                            filesystem, _join_path_parts(root, *file.values())
                        )
                    ):
                        record_numbers = pa.array(
                            range(offset, offset + len(chunk)), pa.int64()
                        )
                        rows = batch.select(passthrough_cols).take(
                            [row_index] * len(chunk)
                        )
                        yield rows.append_column(
                            "record_no", record_numbers
                        ).append_column("record", chunk)
                        offset += len(chunk)

        record_schema = StructType.fromDDL("record_no long, record string")
        schema = StructType([*files.select(*passthrough_cols).schema, *record_schema])
        num_partitions = 4 * files.sparkSession.sparkContext.defaultParallelism
        partitioned_files = files.select(
            "folder", "file_path", *passthrough_cols
        ).repartition(num_partitions, "folder")
        return partitioned_files.mapInArrow(read_files, schema)


def _list_exports(filesystem: FileSystem, root: str) -> Iterator[dict]:
    for entry in filesystem.get_file_info(FileSelector(root)):
        if entry.type == FileType.Directory:
            match = _ACCOUNT_FOLDER_PATTERN.fullmatch(entry.base_name)
            is_valid_id = match and -(2**63) <= int(match[1]) < 2**63
            yield {
                "folder": entry.base_name,
                "account_id": int(match[1]) if is_valid_id else None,
            }


def _list_export_files(
    filesystem: FileSystem, root: str, export: dict, file_names: Sequence[str]
) -> Iterator[dict]:
    """Yield a placeholder row so the export is always listed, then one row per matching file."""
    yield export | {"file_path": ""}
    if export["account_id"] is None:
        return
    folder = _join_path_parts(root, export["folder"])
    try:
        entries = filesystem.get_file_info(FileSelector(folder, recursive=True))
        matching_files = [
            e
            for e in entries
            if e.type != FileType.Directory and e.base_name in file_names
        ]
        relative_paths = [entry.path[len(folder) + 1 :] for entry in matching_files]
    except (OSError, ValueError):
        yield from (export | {"file_path": name} for name in file_names)
        return
    for entry, path in zip(matching_files, relative_paths):
        header = _read_header(filesystem, entry)
        yield export | {
            "file_path": path,
            "file_bytes": entry.size,
            "file_text": header,
        }


def _read_header(filesystem: FileSystem, file_info: FileInfo) -> str | None:
    """Return the first record, or None if the file is unreadable.

    Files large enough to contain an oversized record are validated by reading them in full.
    """
    try:
        records = _read_records(filesystem, file_info.path)
        header = next(records, "")
        if file_info.size > MAX_RECORD_BYTES:
            for _ in records:
                pass
    except (OSError, ValueError):
        return None
    return header


def _read_records(filesystem: FileSystem, path: str) -> Iterator[str]:
    with filesystem.open_input_stream(path) as stream:
        yield from stream_records(BufferedReader(stream, 2**18))


def _chunk_records(records: Iterable[str]) -> Iterator[pa.Array]:
    chunk, char_count = [], 0
    for record in records:
        chunk.append(record)
        char_count += len(record)
        if len(chunk) == _BATCH_ROWS or char_count >= _BATCH_CHARS:
            yield pa.array(chunk)
            chunk, char_count = [], 0
    if chunk:
        yield pa.array(chunk)


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    row_iter = iter(rows)
    while chunk := list(islice(row_iter, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def _join_path_parts(*parts: str) -> str:
    return "/".join(part for part in parts if part)
