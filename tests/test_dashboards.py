"""Tests for the dashboard JSON export, materialized panels and rollups."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cartledger.operators.ranges.activity import Activity
from cartledger.operators.ranges.selection import Ranges
from cartledger.plans.dashboard_data import export_dashboard_data, read_dashboard_data
from cartledger.plans.dashboards import PANELS, build_for_presets
from cartledger.queries import dashboards, dashboards_sql, insights, loading, ranges_sql
from cartledger.sources.tables import table_path
from cartledger.sources.versions import current_version
from cartledger.sources.warehouse import Warehouse
from tests.support import assert_same_rows, frame, run_sql, collect_sorted_tuples

LIST_FIELDS = ("catNames", "payNames", "reasonNames", "items", "refunds")


def documents(spark, target):
    files = Path(current_version(spark, target)).rglob("part-*")
    lines = (line for file in files for line in file.read_bytes().splitlines())
    parsed = (json.loads(line, parse_float=Decimal) for line in lines)
    return sorted(
        parsed, key=lambda document: (document["account_id"], document["part"])
    )


def concat_list_parts(parts):
    merged_lists = {}
    for part in parts:
        for name in LIST_FIELDS:
            merged_lists.setdefault((part["account_id"], name), []).extend(part[name])
    return merged_lists


def test_document_layout(spark, target):
    max_amount = Decimal("9999999999999999.99")
    special_char_name = 'a "b"\\\n é'
    base_item = {
        "account_id": 7,
        "local_hour": 23,
        "payment": "Norvia",
        "shipping_charge": Decimal(0),
    }
    fields = ("item_id", "order_key", "local_date", "total", "category")
    rows = [
        (1, 2**62 + 1, date(2024, 2, 1), max_amount, "Pantry"),
        (2, 5, date(2024, 1, 9), Decimal("-0.10"), special_char_name),
    ]
    refund = {
        "refund_id": 1,
        "account_id": 7,
        "order_key": 5,
        "amount": Decimal(3),
        "reason": "",
    }
    items = frame(
        spark, "wh_items", [base_item | dict(zip(fields, row)) for row in rows]
    )

    export_dashboard_data(
        items, frame(spark, "wh_refunds", [refund]), target, note='a "note"'
    )

    [document] = documents(spark, target)
    assert date.fromisoformat(document["meta"].pop("generated")) <= date.today()
    assert document == {
        "account_id": 7,
        "part": 0,
        "start": dict.fromkeys(LIST_FIELDS, 0),
        "meta": {"timezone": "local", "note": 'a "note"'},
        "catNames": [special_char_name, "Pantry"],
        "payNames": ["Norvia"],
        "reasonNames": [""],
        "items": [
            [5, "2024-01-09", 23, Decimal("-0.10"), 0, 0, 0],
            [2**62 + 1, "2024-02-01", 23, max_amount, 1, 0, 0],
        ],
        "refunds": [[5, 3, 0]],
        "cancelledDates": [],
    }
    assert collect_sorted_tuples(
        read_dashboard_data(spark, target), "amount", "order_key", "name"
    ) == [
        (Decimal("-0.10"), 5, special_char_name),
        (3, 5, ""),
        (max_amount, 2**62 + 1, "Pantry"),
    ]


@pytest.mark.parametrize("hot", [False, True])
def test_long_histories_are_split_into_parts(
    spark, awkward_tables, target, request, hot
):
    _, items, refunds = Warehouse.read(spark, awkward_tables)
    export_dashboard_data(items, refunds, target)
    unsplit_docs = documents(spark, target)
    if hot:
        request.getfixturevalue("every_key_hot")

    export_dashboard_data(items, refunds, target, part_rows=5)

    parts = documents(spark, target)
    assert max(len(part[name]) for part in parts for name in LIST_FIELDS) == 5
    assert concat_list_parts(parts) == concat_list_parts(unsplit_docs)
    expected = run_sql(awkward_tables, dashboards_sql.EXPORT_DASHBOARD_DATA)
    assert_same_rows(read_dashboard_data(spark, target), expected)


def test_load_summary_counts_produce_same_parts_as_computed_counts(
    spark, awkward_tables, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    target = str(tmp_path / "export")
    summary = loading.load_warehouse(spark, awkward_tables, warehouse_dir)
    _, items, refunds = Warehouse.read(spark, warehouse_dir)
    export_dashboard_data(items, refunds, target, part_rows=5)
    expected_docs = documents(spark, target)

    export_dashboard_data(items, refunds, target, part_rows=5, row_counts=summary)

    assert any(document["part"] for document in expected_docs)
    assert documents(spark, target) == expected_docs


def test_long_histories_with_nulls_and_duplicates(spark, target):
    # Synthetic data: every row is duplicated, and one name is both a category and a payment method.
    fields = ("item_id", "account_id", "category", "payment")
    rows = [(1, 7, "A", "B"), (2, 7, "B", ""), (3, None, "C", "D"), (4, None, "C", "D")]
    items = frame(spark, "wh_items", [dict(zip(fields, row)) for row in rows * 2])

    export_dashboard_data(items, frame(spark, "wh_refunds", []), target, part_rows=3)

    entries = read_dashboard_data(spark, target)
    assert collect_sorted_tuples(
        entries, "account_id", "seq", "name_idx", "name", "pay_idx", "payment"
    ) == [
        *((None, seq, 0, "C", 0, "D") for seq in range(4)),
        *((7, seq, 0, "A", 0, "B") for seq in (0, 1)),
        *((7, seq, 1, "B", 1, "") for seq in (2, 3)),
    ]


def test_all_panels_are_materialized(spark, awkward_tables, target):
    dashboards.build_requested_dashboards(spark, awkward_tables, target)
    for name in {*PANELS, "kept_vs_refunded"} - {"overview"}:
        stored_df = spark.read.parquet(table_path(current_version(spark, target), name))
        sql = getattr(ranges_sql, f"RANGE_{name.upper()}")
        assert_same_rows(stored_df, run_sql(awkward_tables, sql))


def test_shared_aggregates_preserve_panel_results_with_nulls_and_duplicates(
    spark, target
):
    # Synthetic data: every row is duplicated, plus one copy per field with that field set to null.
    def make_dirty_df(table_name, rows):
        rows_with_nulls = [row | {field: None} for row in rows for field in row]
        return frame(spark, table_name, [*rows, *rows, *rows_with_nulls])

    base_item = {
        "account_id": 1,
        "local_hour": 23,
        "total": Decimal(9),
        "shipping_charge": Decimal(0),
    }
    base_item |= {"category": "Pantry", "payment": "Norvia"}
    item_rows = [(1, date(2023, 12, 31)), (1, date(2024, 1, 1)), (2, date(2024, 3, 5))]
    fields = ("account_id", "order_key", "reason")
    refund_rows = [(1, 1, "Late"), (1, 1, ""), (2, 2, "Late"), (1, 3, "Lost")]
    items = make_dirty_df(
        "wh_items",
        [base_item | {"order_key": key, "local_date": day} for key, day in item_rows],
    )
    refunds = make_dirty_df(
        "wh_refunds", [dict(zip(fields, row), amount=Decimal(2)) for row in refund_rows]
    )

    build_for_presets(Activity.of_accounts(items, refunds), target)

    presets = Ranges.presets(items)
    baseline = Activity.of_accounts(items, refunds)
    baseline = baseline.with_stored_orders()
    for name, panel in PANELS.items():
        stored_df = spark.read.parquet(table_path(current_version(spark, target), name))
        assert_same_rows(stored_df, panel(presets, baseline))
    assert_same_rows(baseline.with_stored_order_sums().refunded(), baseline.refunded())


def test_rollup_replaces_previous_version(spark, small_tables, awkward_tables, target):
    insights.daily_rollup(spark, small_tables, target)
    insights.daily_rollup(spark, awkward_tables, target)
    stored_df = spark.read.parquet(
        table_path(current_version(spark, target), "order_daily")
    )
    sql = "SELECT order_key, local_date, sum(total)::DECIMAL(18,2) spend FROM wh_items GROUP BY ALL"
    assert_same_rows(stored_df, run_sql(awkward_tables, sql))
