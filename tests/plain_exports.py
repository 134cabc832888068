"""Reference export parser built on Python's csv module, used to validate the Spark readers."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from operator import itemgetter
from pathlib import Path

from cartledger.operators.export_files import FILE_KINDS, FileKind
from cartledger.plans.load import LOAD_MEASURES
from cartledger.queries.loading_sql import LOAD_WAREHOUSE
from tests.support import run_sql, write_rows


def filter_by_kind(files: list[dict], kind: FileKind) -> list[dict]:
    matching = [file for file in files if file["file_path"].split("/")[-1] == kind.name]
    return sorted(matching, key=itemgetter("file_path"))


def group_by_account(files: list[dict]) -> dict[int, list[dict]]:
    files_by_account = defaultdict(list)
    for file in files:
        files_by_account[file["account_id"]].append(file)
    return dict(sorted(files_by_account.items()))


def find_missing_columns(file: dict, kind: FileKind) -> str:
    header = _read_csv_rows(file)[0]
    return ",".join(name for name in kind.required if name not in header)


def parse_records(file: dict, kind: FileKind) -> list[dict]:
    header, *rows = _read_csv_rows(file)
    records = (dict(zip(header, row)) for row in rows)
    return [
        {
            "file_id": file["file_id"],
            "account_id": file["account_id"],
            "record_no": record_no,
        }
        | {
            name.lower().replace(" ", "_"): row.get(name) or None
            for name in kind.headers
        }
        for record_no, row in enumerate(records, start=1)
    ]


def compute_load_outcomes(
    files: list[dict], rules: list[dict], staging_dir: Path
) -> list[dict]:
    """Stage the records and run the load SQL to compute each account's status and measures."""
    statuses, order_records, refund_records = {}, [], []
    for account_id, account_files in group_by_account(files).items():
        selected_files = [
            (file, kind)
            for kind in FILE_KINDS
            for file in filter_by_kind(account_files, kind)[:1]
        ]
        if len(selected_files) < len(FILE_KINDS):
            statuses[account_id] = "missing_file"
        elif any(
            find_missing_columns(*file_and_kind) for file_and_kind in selected_files
        ):
            statuses[account_id] = "bad_header"
        else:
            statuses[account_id] = "loaded"
            order_records += parse_records(*selected_files[0])
            refund_records += parse_records(*selected_files[1])
    write_rows(
        staging_dir,
        "order_history",
        [row | {"line_id": n} for n, row in enumerate(order_records)],
    )
    write_rows(staging_dir, "refund_details", refund_records)
    write_rows(staging_dir, "category_rules", rules)
    measures_by_account = {
        row["account_id"]: row
        for row in run_sql(staging_dir, LOAD_WAREHOUSE).to_pylist()
    }
    return [
        {"account_id": account_id, "status": status}
        | measures_by_account.get(
            account_id, dict.fromkeys(LOAD_MEASURES, 0 if status == "loaded" else None)
        )
        for account_id, status in statuses.items()
    ]


def _read_csv_rows(file: dict) -> list[list[str]]:
    buffer = io.StringIO(file["file_text"].removeprefix("\ufeff"), newline="")
    return [row for row in csv.reader(buffer) if row] or [[]]
