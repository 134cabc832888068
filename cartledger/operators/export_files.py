"""Locate the order and refund files of each export and parse them into rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions import csv_text
from cartledger.functions.parsing import prevent_filter_pushdown


class FileKind(NamedTuple):
    """A type of export file: its exact name, the headers to read and the required headers."""

    column: str
    name: str
    headers: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def matches(self) -> Column:
        """Whether the basename of ``file_path`` equals this file name."""
        return F.substring_index("file_path", "/", -1) == self.name

    @property
    def missing_columns(self) -> Column:
        """The required headers missing from ``file_text``, as a comma-separated string."""
        missing = F.array_except(
            F.lit(list(self.required)), csv_text.parse_header(F.col("file_text"))
        )
        return F.array_join(missing, ",")


# File and header names as the shop exports them. Other columns, such as addresses, are never read.
ORDER_FILE = FileKind(
    column="order_file",
    name="Order History.csv",
    headers=(
        "Order ID",
        "Order Status",
        "Order Date",
        "Total Amount",
        "Original Quantity",
        "Product Name",
        "Payment Method Type",
        "Shipping Charge",
    ),
    required=("Order ID",),
)
REFUND_FILE = FileKind(
    column="refund_file",
    name="Refund Details.csv",
    headers=(
        "Order ID",
        "Refund Date",
        "Creation Date",
        "Refund Amount",
        "Payment Status",
        "Disbursement Type",
        "Reversal Reason",
    ),
    required=("Creation Date", "Order ID", "Refund Amount", "Refund Date"),
)
FILE_KINDS = (ORDER_FILE, REFUND_FILE)

LOADED = "loaded"
BAD_HEADER = "bad_header"
MISSING_FILE = "missing_file"
UNREADABLE = "unreadable"

# Splits files into rows with the given columns, a zero-based ``record_no`` and the raw ``record``.
RecordSplitter = Callable[[DataFrame, Sequence[str]], DataFrame]

# Records are repartitioned in fixed-size chunks. For a join, a file's chunks are grouped into one
# block per ``_BLOCK_BYTES``, so the other side can know the block count before the file is split.
_RECORDS_PER_CHUNK = 1_000
_BLOCK_BYTES = 2**18


def require_any_file(files: DataFrame, *kinds: FileKind) -> None:
    """Raise ``FileNotFoundError`` if no file matches any kind, which suggests a wrong source."""
    if all(files.filter(kind.matches).isEmpty() for kind in kinds):
        names = " or ".join(repr(kind.name) for kind in kinds)
        raise FileNotFoundError(f"no export found: there is no file named {names}")


def cut_texts(files: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Split the ``file_text`` column into numbered records. Implements ``RecordSplitter``."""
    numbered = F.posexplode(csv_text.split_records(F.col("file_text"))).alias(
        "record_no", "record"
    )
    return files.select(*carried, numbered)


def parse_records(files: DataFrame, kind: FileKind) -> DataFrame:
    """Parse files of this kind into rows of file id, account id, record number and text fields."""
    chunks = _split_into_chunks(files, kind, cut_texts).repartition("file_id", "run")
    return _parse_fields(chunks, kind, "file_id", "account_id")


def parse_selected_files(
    files: DataFrame,
    exports: DataFrame,
    kind: FileKind,
    splitter: RecordSplitter,
    *carried: str,
) -> DataFrame:
    """Parse the files selected in ``exports``, passing through its ``carried`` columns.

    The join reuses the shuffle that distributes the blocks, so the text is shuffled only once.
    """
    selected_file = F.col(kind.column)
    join_keys = ["file_id", "account_id", "block"]
    block_ids = F.explode(F.sequence(F.lit(0), selected_file["blocks"] - 1)).alias(
        "block"
    )
    selected_blocks = exports.select(
        selected_file["file_id"].alias("file_id"), "account_id", block_ids, *carried
    )
    block_id = (F.col("run") % F.col("blocks")).cast("int")
    blocks = (
        _split_into_chunks(files, kind, splitter)
        .withColumn("block", block_id)
        .repartition(*join_keys)
    )
    return _parse_fields(
        blocks.join(selected_blocks, join_keys), kind, "account_id", *carried
    )


def read_order_files(files: DataFrame) -> DataFrame:
    """Parse all order files. Raise ``FileNotFoundError`` if there are none."""
    require_any_file(files, ORDER_FILE)
    return parse_records(files, ORDER_FILE)


def read_refund_files(files: DataFrame) -> DataFrame:
    """Parse all refund files, skipping those reported by ``find_invalid_files``."""
    valid_files = files.filter(
        REFUND_FILE.matches & (REFUND_FILE.missing_columns == "")
    )
    return parse_records(valid_files, REFUND_FILE)


def find_invalid_files(files: DataFrame, kind: FileKind) -> DataFrame:
    """Return the files of this kind that lack required columns, with the missing column names."""
    checked = files.filter(kind.matches).select(
        "file_id",
        "account_id",
        "file_path",
        kind.missing_columns.alias("missing_columns"),
    )
    return checked.filter(F.col("missing_columns") != "")


def file_candidate(files: DataFrame, kind: FileKind, *extra_fields: Column) -> Column:
    """Build a metadata struct for files of this kind. The minimum struct is the file to load."""
    missing = kind.missing_columns.alias("missing_columns")
    metadata = F.struct(
        "file_path", "file_id", missing, _block_count(files), *extra_fields
    )
    return F.when(kind.matches, metadata)


def select_files(files: DataFrame) -> DataFrame:
    """Return one row per account with the selected ``file_candidate`` and match count per kind."""
    return files.groupBy("account_id").agg(
        *(F.min(file_candidate(files, kind)).alias(kind.column) for kind in FILE_KINDS),
        *(F.count_if(kind.matches).alias(f"{kind.column}s") for kind in FILE_KINDS),
    )


def export_status(incomplete: str = MISSING_FILE) -> Column:
    """Return ``LOADED`` if an account's selected files are loadable, or else the failure reason."""
    orders, refunds = (F.col(kind.column) for kind in FILE_KINDS)
    return (
        F.when(orders.isNull() | refunds.isNull(), incomplete)
        .when(
            orders["missing_columns"].isNull() | refunds["missing_columns"].isNull(),
            UNREADABLE,
        )
        .when(
            (orders["missing_columns"] != "") | (refunds["missing_columns"] != ""),
            BAD_HEADER,
        )
        .otherwise(LOADED)
    )


def locate_files(files: DataFrame) -> DataFrame:
    """Report, per account and file kind, which file a load would use and whether it is valid."""

    def file_status(kind: FileKind) -> Column:
        selected_file = F.col(kind.column)
        return F.struct(
            F.lit(kind.name).alias("file_name"),
            F.col(f"{kind.column}s").alias("matches"),
            selected_file["file_path"].alias("chosen_path"),
            selected_file["missing_columns"].alias("missing_columns"),
            selected_file["missing_columns"].eqNullSafe("").alias("usable"),
        )

    return select_files(files).select(
        "account_id", F.inline(F.array(*map(file_status, FILE_KINDS)))
    )


def _block_count(files: DataFrame) -> Column:
    """Compute the block count from file size, using ``file_bytes`` for files only listed so far."""
    size = (
        F.col("file_bytes")
        if "file_bytes" in files.columns
        else F.octet_length("file_text")
    )
    return (size / _BLOCK_BYTES + 1).cast("int").alias("blocks")


def _split_into_chunks(
    files: DataFrame, kind: FileKind, splitter: RecordSplitter
) -> DataFrame:
    """Split readable files of a kind into records with a chunk id (``run``) and field ``positions``.

    The task that reads a file only splits it into records. Callers repartition them by chunk
    before further processing, so that a very large account's file does not cause a straggler.
    """
    text = F.col("file_text")
    positions = F.array(
        *(csv_text.find_column_index(F.col("header"), name) for name in kind.headers)
    )
    readable_files = (
        files.filter(kind.matches & text.isNotNull())
        .withColumn("header", csv_text.parse_header(text))
        .withColumns({"positions": positions, "blocks": _block_count(files)})
    )
    records = splitter(readable_files, ["file_id", "account_id", "positions", "blocks"])
    record_no = F.col("record_no")
    return records.filter(record_no > 0).withColumn(
        "run", F.floor(record_no / _RECORDS_PER_CHUNK)
    )


def _parse_fields(records: DataFrame, kind: FileKind, *carried: str) -> DataFrame:
    with_fields = records.withColumn(
        "fields", prevent_filter_pushdown(csv_text.split_raw_fields(F.col("record")))
    )
    values = [
        csv_text.field_value(F.get("fields", F.col("positions")[i])).alias(
            _column_name(name)
        )
        for i, name in enumerate(kind.headers)
    ]
    return with_fields.select(
        *carried, F.col("record_no").cast("long").alias("record_no"), *values
    )


def _column_name(header: str) -> str:
    return header.lower().replace(" ", "_")
