"""Tests for discovering, parsing and loading CSV export files. All file contents are synthetic."""

import os
import stat
from io import BytesIO
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from cartledger.functions import csv_text
from cartledger.operators import export_files
from cartledger.operators.export_files import FILE_KINDS, ORDER_FILE, REFUND_FILE
from cartledger.plans.load_files import load_export_folders
from cartledger.queries import cleaning, loading
from cartledger.sources.tables import read_rules
from cartledger.sources.versions import current_version, published_versions
from tests import plain_exports as plain
from tests.support import (
    collect_dicts,
    evaluate,
    frame,
    read_rows,
    collect_sorted_tuples,
)


def write_export_files(files, source_dir):
    for file in files:
        path = source_dir / str(file["account_id"]) / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    return str(source_dir)


def parse_records_in_file_order(files, kind):
    records = [record for file in files for record in plain.parse_records(file, kind)]
    return sorted(records, key=itemgetter("file_id", "record_no"))


def test_reads_order_files(spark, any_tables):
    files = plain.filter_by_kind(read_rows(any_tables, "export_files"), ORDER_FILE)
    actual = collect_dicts(
        cleaning.read_order_files(spark, any_tables), "file_id", "record_no"
    )
    assert actual == parse_records_in_file_order(files, ORDER_FILE)


def test_reads_refund_files_and_quarantines_invalid_files(spark, any_tables, target):
    files = plain.filter_by_kind(read_rows(any_tables, "export_files"), REFUND_FILE)
    missing_columns = {
        file["file_id"]: plain.find_missing_columns(file, REFUND_FILE) for file in files
    }

    actual = collect_dicts(
        cleaning.read_refund_files(spark, any_tables, target), "file_id", "record_no"
    )

    assert actual == parse_records_in_file_order(
        [f for f in files if not missing_columns[f["file_id"]]], REFUND_FILE
    )
    quarantined_files = read_rows(current_version(spark, target), "set_aside")
    reported_missing = {
        row["file_id"]: row["missing_columns"] for row in quarantined_files
    }
    assert reported_missing == {
        file_id: columns for file_id, columns in missing_columns.items() if columns
    }


def test_locates_export_files(spark, any_tables):
    expected = []
    for account_id, files in plain.group_by_account(
        read_rows(any_tables, "export_files")
    ).items():
        for kind in FILE_KINDS:
            matches = plain.filter_by_kind(files, kind)
            path = matches[0]["file_path"] if matches else None
            missing_columns = (
                plain.find_missing_columns(matches[0], kind) if matches else None
            )
            expected.append(
                (
                    account_id,
                    kind.name,
                    len(matches),
                    path,
                    missing_columns,
                    missing_columns == "",
                )
            )
    assert (
        collect_sorted_tuples(cleaning.locate_export_files(spark, any_tables))
        == expected
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        pytest.param('1,"a,""b""\r\nc\\"\r\n', [("1", 'a,"b"\r\nc\\')], id="quoting"),
        pytest.param(
            '1,14" wide\n2,x', [("1", '14" wide'), ("2", "x")], id="stray quote"
        ),
        pytest.param(
            '\r\n\n,\n""\n \n', [(None, None), (None, None), (" ", None)], id="blanks"
        ),
        pytest.param("1\n2,b,surplus,more", [("1", None), ("2", "b")], id="ragged"),
        pytest.param('"""","\n\n"', [('"', "\n\n")], id="only quotes and breaks"),
        pytest.param('1,"cut off\n2,b', [("1", "cut off\n2,b")], id="unclosed quote"),
        pytest.param(
            '1,"' + 'é""\n' * 200_000 + '"', [("1", 'é"\n' * 200_000)], id="long field"
        ),
    ],
)
def test_parses_csv_edge_cases(spark, body, expected):
    text = '\ufeff"Order ID",Product Name\n' + body
    file = {
        "file_id": 1,
        "account_id": 1,
        "file_path": ORDER_FILE.name,
        "file_text": text,
    }
    parsed_df = export_files.read_order_files(frame(spark, "export_files", [file]))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            parsed_df, "record_no", "order_id", "product_name"
        )
    ] == expected


def test_parser_matches_python_csv_on_fuzzed_input(spark):
    rng = Random(1)
    tokens = ["a", "é", " ", ",", ",", '"', '"', "\n", "\r\n", "\\"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3_000)]
    files = [
        {"file_id": file_id, "account_id": 1, "file_path": ORDER_FILE.name}
        | {"file_text": "Order ID,Product Name,Order Status\n" + body}
        for file_id, body in enumerate(bodies)
    ]
    parsed_df = export_files.read_order_files(frame(spark, "export_files", files))
    assert collect_dicts(
        parsed_df, "file_id", "record_no"
    ) == parse_records_in_file_order(files, ORDER_FILE)


def test_loads_uploaded_files(spark, any_tables, tmp_path):
    files, rules = (
        read_rows(any_tables, name) for name in ("export_files", "category_rules")
    )
    actual = collect_dicts(loading.load_export_folders(spark, any_tables), "account_id")
    assert actual == plain.compute_load_outcomes(files, rules, tmp_path)


def test_loads_export_folders_from_disk(spark, awkward_tables, tmp_path, target):
    files, rules = (
        read_rows(awkward_tables, name) for name in ("export_files", "category_rules")
    )
    assert any(file["file_text"] == "" for file in files)
    source_dir = write_export_files(files, tmp_path / "exports 100% +é")

    summary = load_export_folders(
        spark, source_dir, target, read_rules(spark, awkward_tables)
    )

    assert collect_dicts(summary, "account_id") == plain.compute_load_outcomes(
        files, rules, tmp_path
    )


def test_stream_records_matches_split_records(spark):
    rng = Random(2)
    tokens = ["a", "é", ",", ",", '"', '"', "\n", "\r\n", "\r"]
    texts = [
        "\ufeff" * (n % 2) + "".join(rng.choices(tokens, k=rng.randrange(25)))
        for n in range(3_000)
    ]
    streamed_records = [
        list(csv_text.stream_records(BytesIO(text.encode()))) for text in texts
    ]
    assert streamed_records == evaluate(
        spark, csv_text.split_records(F.col("text")), text=texts
    )


def test_loads_hidden_folders_and_isolates_account_failures(
    spark, awkward_tables, tmp_path, target
):
    orders_csv = (
        "Order ID,Order Status,Order Date,Total Amount\n"
        + "a,Closed,2024-01-01,1\n" * 25_000
    )
    file_contents = {
        ORDER_FILE.name: orders_csv,
        REFUND_FILE.name: ",".join(REFUND_FILE.headers),
    }
    subdir_by_account = {
        1: "plain",
        2: "_export",
        "account_id=3": ".unzipped",
        4: "a",
        5: "a",
        "notes": "a",
    }
    files = [
        {"account_id": account_id, "file_path": f"{subdir}/{name}", "file_text": text}
        for account_id, subdir in subdir_by_account.items()
        for name, text in file_contents.items()
    ]
    source_dir = tmp_path / "in"
    write_export_files(files, source_dir)
    # A socket node is listed like a regular file but cannot be opened by any user.
    os.mknod(source_dir / "4" / ORDER_FILE.name, stat.S_IFSOCK)
    with (source_dir / "5" / "a" / ORDER_FILE.name).open("ab") as oversized_record_file:
        oversized_record_file.truncate(2**31 + 1)
    (source_dir / "6").mkdir()

    summary = load_export_folders(
        spark, str(source_dir), target, read_rules(spark, awkward_tables)
    )

    assert collect_sorted_tuples(summary, "account_id", "status", "items") == [
        *((account_id, "loaded", 25_000) for account_id in (1, 2, 3)),
        *((4, "unreadable", None), (5, "unreadable", None), (6, "missing_file", None)),
    ]
    assert read_rows(current_version(spark, target), "stray_folders") == [
        {"folder": "notes"}
    ]


def test_raises_when_no_export_is_found(spark, empty_tables, tmp_path, target):
    rules = read_rules(spark, empty_tables)
    non_export_dir = write_export_files(
        [{"account_id": 1, "file_path": "about.txt", "file_text": "x"}], tmp_path / "in"
    )
    for source_dir in (non_export_dir, str(tmp_path / "absent")):
        with pytest.raises(FileNotFoundError, match="no export found"):
            load_export_folders(spark, source_dir, target, rules)
    assert not published_versions(spark, target)
    with pytest.raises(FileNotFoundError, match="Order History.csv"):
        cleaning.read_order_files(spark, empty_tables)
