"""Streaming results match batch results regardless of micro-batch boundaries or where the job is interrupted."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cartledger.operators.export_files import ORDER_FILE, REFUND_FILE
from cartledger.operators.quality import constraint_violations
from cartledger.plans.load import table_measures, union_tables
from cartledger.queries import cleaning, streams, streams_sql
from cartledger.sources import versions
from cartledger.sources.tables import BATCH_BYTES_SETTING, stream_table, table_path
from cartledger.sources.versions import current_version, published_versions
from cartledger.streaming.arrivals import read_ingested_warehouse
from cartledger.streaming.items import buying_streaks
from tests import plain_exports as plain
from tests.awkward_tables import render_csv
from tests.support import (
    assert_same_rows,
    collect_dicts,
    executions,
    read_rows,
    run_sql,
    override_setting,
    stopped_at,
    write_rows,
)

NUM_BATCHES = 4


@pytest.fixture
def inbox(awkward_tables, tmp_path, monkeypatch):
    monkeypatch.setattr("cartledger.streaming.store.COMPACT_EVERY", 2)
    write_rows(
        tmp_path / "inbox",
        "category_rules",
        read_rows(awkward_tables, "category_rules"),
    )
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(awkward_tables, inbox):
    def write_batch(batch_index, *tables):
        for name in tables:
            write_rows(
                inbox, name, read_rows(awkward_tables, name)[batch_index::NUM_BATCHES]
            )

    return write_batch


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_refund_batches", ["refund_details"]),
        ("stream_order_balances", ["order_history", "refund_details"]),
        ("stream_monthly_spend", ["wh_items"]),
        ("stream_buying_streaks", ["wh_items"]),
    ],
)
def test_recovers_from_failures_before_and_after_commit(
    spark, inbox, deliver, target, name, tables
):
    run_stream = getattr(streams, name)
    reference_sql = getattr(streams_sql, name.upper())

    deliver(0, *tables)
    assert_same_rows(run_stream(spark, inbox, target), run_sql(inbox, reference_sql))
    deliver(1, *tables)
    with stopped_at(versions, "create_marker"):
        run_stream(spark, inbox, target)
    with stopped_at(versions, "create_marker", after=True):
        run_stream(spark, inbox, target)
    deliver(2, *tables)
    deliver(3, *tables)
    with override_setting(spark, BATCH_BYTES_SETTING, "1"):
        run_stream(spark, inbox, target)

    assert list(published_versions(spark, target)) == [0, 1, 2, 3]
    assert_same_rows(run_stream(spark, inbox, target), run_sql(inbox, reference_sql))


def test_batch_writes_only_changed_rows(spark, awkward_tables, inbox, target):
    late_row, *other_rows = read_rows(awkward_tables, "wh_items")
    # The second batch is compacted with the first; the third is written as a separate delta.
    for rows in (other_rows[::2], other_rows[1::2], [late_row]):
        write_rows(inbox, "wh_items", rows)
        streams.stream_monthly_spend(spark, inbox, target)
    written_rows = read_rows(current_version(spark, target), "months")
    assert [row["month"] for row in written_rows] == [f"{late_row['local_date']:%Y-%m}"]


def test_single_order_batch_reads_few_parquet_pages_of_large_state(
    spark, inbox, target
):
    def make_refund(order_id, creation_date="1"):
        defaults = {
            "payment_status": "Completed",
            "disbursement_type": "Refund",
            "refund_amount": "1",
        }
        return defaults | {
            "account_id": 1,
            "order_id": str(order_id),
            "creation_date": creation_date,
        }

    write_rows(inbox, "order_history", [])
    with override_setting(spark, "parquet.page.row.count.limit", "500"):
        for creation_date in "12":
            write_rows(
                inbox,
                "refund_details",
                [make_refund(order_id, creation_date) for order_id in range(30_000)],
            )
            streams.stream_order_balances(spark, inbox, target)
    assert len(read_rows(current_version(spark, target), "held_refunds")) == 60_000

    write_rows(inbox, "refund_details", [make_refund(7, "3")])
    with executions(spark) as metrics:
        streams.stream_order_balances(spark, inbox, target)
    assert 0 < metrics.rows_read("held_refunds") < 5_000

    write_rows(inbox, "refund_details", [make_refund("new")])
    streams.stream_order_balances(spark, inbox, target)
    assert len(read_rows(current_version(spark, target), "held_refunds")) == 30_001


def test_uses_rocksdb_state_store_when_provider_is_unset(spark, inbox, deliver, target):
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    deliver(0, "wh_items")
    streams.stream_buying_streaks(unconfigured_session, inbox, target)
    assert (
        "RocksDBStateStoreProvider"
        in Path(target, "_progress", "offsets", "0").read_text()
    )


def test_running_stream_picks_up_new_files(spark, inbox, deliver, target):
    def wait_for_batches(num_batches):
        deadline = time.monotonic() + 120
        while len(published_versions(spark, target)) < num_batches:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    deliver(0, "wh_items")
    stream_df = stream_table(spark, inbox, "wh_items")
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            buying_streaks, stream_df, target, interval="1 second"
        )
        try:
            wait_for_batches(1)
            deliver(1, "wh_items")
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        stream_future.result(), run_sql(inbox, streams_sql.STREAM_BUYING_STREAKS)
    )


def test_items_are_appended_exactly_once_regardless_of_file_age(
    spark, inbox, deliver, target
):
    for batch_index in range(NUM_BATCHES):
        deliver(batch_index, "order_history")
        if batch_index == 2:
            for file in Path(table_path(inbox, "order_history")).iterdir():
                os.utime(file, (1e9, 1e9))
        totals_df = streams.stream_load_items(spark, inbox, target)
    assert_same_rows(totals_df, run_sql(inbox, streams_sql.STREAM_LOAD_ITEMS))
    items_df = spark.read.parquet(table_path(target, "items"))
    assert_same_rows(items_df, cleaning.clean_order_lines(spark, inbox))


def test_exports_are_loaded_and_replaced_as_their_files_arrive(
    spark, inbox, deliver, target, tmp_path
):
    deliver(0, "export_files")
    deliver(1, "export_files")
    initial_statuses = collect_dicts(
        streams.stream_export_arrivals(spark, inbox, target), "account_id"
    )
    deliver(2, "export_files")
    with stopped_at(versions, "create_marker"):
        streams.stream_export_arrivals(spark, inbox, target)
    deliver(3, "export_files")

    status_df = streams.stream_export_arrivals(spark, inbox, target)

    files = read_rows(inbox, "export_files")
    rules = read_rows(inbox, "category_rules")
    expected = plain.compute_load_outcomes(files, rules, tmp_path)
    for outcome, account_files in zip(expected, plain.group_by_account(files).values()):
        outcome["status"] = outcome["status"].replace("missing_file", "waiting")
        outcome |= {
            "files": len(account_files),
            "last_received": max(f["received_at"] for f in account_files),
        }
    assert collect_dicts(status_df, "account_id") == expected
    final_item_counts = {row["account_id"]: row["items"] for row in expected}
    assert any(
        row["items"] not in (None, final_item_counts[row["account_id"]])
        for row in initial_statuses
    )

    warehouse = read_ingested_warehouse(spark, target)
    assert constraint_violations(warehouse).filter("violations > 0").isEmpty()
    stored_totals_df = (
        union_tables(warehouse).groupBy("account_id").agg(*table_measures())
    )
    assert_same_rows(
        stored_totals_df, status_df.filter("items > 0").select(stored_totals_df.columns)
    )


def test_stream_fails_when_pending_upload_is_deleted(spark, inbox, target):
    def upload(file_id, file_spec):
        file_row = {"file_id": file_id, "account_id": 1, "file_path": file_spec.name}
        write_rows(
            inbox, "export_files", [file_row | {"file_text": render_csv(file_spec, [])}]
        )

    upload(1, ORDER_FILE)
    assert (
        streams.stream_export_arrivals(spark, inbox, target).first().status == "waiting"
    )
    [pending_file] = Path(table_path(inbox, "export_files")).iterdir()
    pending_file.unlink()
    upload(2, REFUND_FILE)
    with pytest.raises(Exception, match="upload 1 is no longer in"):
        streams.stream_export_arrivals(spark, inbox, target)
