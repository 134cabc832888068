"""Test the output of the load, reload and refresh jobs, including interrupted runs."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartledger.operators.quality import constraint_violations
from cartledger.plans import load, reload
from cartledger.queries import cleaning, loading, reporting
from cartledger.sources.scratch import shared_folder
from cartledger.sources.tables import (
    read_rules,
    read_staged_exports,
    read_table,
    table_path,
)
from cartledger.sources.versions import current_version, published_versions
from cartledger.sources.warehouse import TABLE_KEYS, TABLE_NAMES, Warehouse
from tests.support import assert_same_rows, frame, stopped_at, collect_sorted_tuples


@pytest.fixture(scope="module")
def loaded(spark, awkward_tables, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("warehouse"))
    loading.load_warehouse(spark, awkward_tables, target)
    return target


def test_written_tables_match_cleaned_rows(spark, awkward_tables, loaded):
    version_dir = current_version(spark, loaded)
    orders, items, refunds = (
        spark.read.parquet(table_path(version_dir, name)).drop("bucket")
        for name in ("wh_orders", "wh_items", "wh_refunds")
    )
    raw_lines = read_table(spark, awkward_tables, "order_history").fillna(
        {"order_id": ""}
    )
    items = items.withColumnRenamed("item_id", "line_id")
    order_keys = (
        raw_lines.join(items, ["line_id", "account_id"])
        .select("order_key", "order_id")
        .distinct()
    )

    assert order_keys.count() == orders.count()
    assert_same_rows(orders, cleaning.anonymize_orders(spark, awkward_tables))
    clean_items = cleaning.clean_order_lines(spark, awkward_tables)
    assert_same_rows(items.select(clean_items.columns), clean_items)
    clean_refunds = cleaning.clean_refunds(spark, awkward_tables)
    assert_same_rows(
        refunds.join(order_keys, "order_key").select(clean_refunds.columns),
        clean_refunds,
    )


def test_load_is_idempotent_and_writes_no_sensitive_data(spark, awkward_tables, loaded):
    def list_parquet_files():
        scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
        return {
            *scratch_dir.glob("scratch-*/**/part-*.parquet"),
            *Path(loaded).rglob("part-*.parquet"),
        }

    before = Warehouse.read(spark, loaded)
    existing_files = list_parquet_files()
    loading.load_warehouse(spark, awkward_tables, loaded)
    after = Warehouse.read(spark, loaded)

    assert set(after.items.inputFiles()).isdisjoint(before.items.inputFiles())
    for after_df, before_df in zip(after, before):
        assert_same_rows(after_df, before_df)
    written_columns = {
        name
        for f in list_parquet_files() - existing_files
        for name in pq.read_schema(f).names
    }
    assert not written_columns & {
        "order_id",
        "product_name",
        "product_code",
        "payment_method_type",
    }
    assert after.items.filter(F.col("payment").rlike(r"\p{Nd}")).isEmpty()
    assert_same_rows(
        spark.table("v_order_totals"), reporting.order_totals(spark, loaded)
    )
    assert_same_rows(spark.table("v_monthly"), reporting.monthly_spend(spark, loaded))


def test_load_with_constraint_violation_is_not_published(
    spark, awkward_tables, target, monkeypatch
):
    monkeypatch.setattr(
        "cartledger.operators.order_lines.local_hour", lambda *_: F.lit(24)
    )
    with pytest.raises(load.LoadValidationError, match="hour_range in wh_items"):
        loading.refresh_dashboards(spark, awkward_tables, target)
    assert not published_versions(spark, f"{target}/warehouse")
    assert not Path(target, "dashboard_data").exists()


def test_nulls_and_duplicate_keys_violate_constraints(spark, loaded):
    orders, items, refunds = Warehouse.read(spark, loaded)
    duplicate_orders = orders.filter("order_key < 2")
    reason_with_nulls = F.when(F.col("refund_id") > 2, F.col("reason"))
    invalid_warehouse = Warehouse(
        orders.union(duplicate_orders).union(duplicate_orders),
        items,
        refunds.withColumn("reason", reason_with_nulls),
    )
    violations = constraint_violations(invalid_warehouse).filter("violations > 0")
    assert collect_sorted_tuples(
        violations, "rule_name", "table_name", "violations"
    ) == [
        ("null_value", "wh_refunds", 3),
        ("repeated_key", "wh_orders", 2),
    ]


def test_reload_preserves_other_accounts_and_is_repeatable(
    spark, awkward_tables, target
):
    original = Warehouse.read(spark, awkward_tables)
    staged_accounts = read_table(spark, awkward_tables, "order_history").select(
        "account_id"
    )

    with stopped_at(reload, "write_table"):
        loading.reload_accounts(spark, awkward_tables, target)
    for published_df, original_df in zip(Warehouse.read(spark, target), original):
        assert_same_rows(published_df, original_df)

    first_run = loading.reload_accounts(spark, awkward_tables, target)
    second_run = loading.reload_accounts(spark, awkward_tables, target)

    assert_same_rows(second_run.drop("action"), first_run.drop("action"))
    merged = Warehouse.read(spark, target)
    unchanged = [table.join(staged_accounts, "account_id", "anti") for table in merged]
    reloaded = Warehouse(
        *(
            t.join(staged_accounts, "account_id", "semi").select(t.columns)
            for t in merged
        )
    )
    assert constraint_violations(reloaded).filter("violations > 0").isEmpty()
    for merged_df, unchanged_df, original_df, key in zip(
        merged, unchanged, original, TABLE_KEYS
    ):
        assert_same_rows(
            unchanged_df, original_df.join(staged_accounts, "account_id", "anti")
        )
        assert merged_df.select(key).distinct().count() == merged_df.count()
        assert unchanged_df.join(reloaded.orders, "order_key", "semi").isEmpty()


def test_reload_handles_null_duplicate_and_orphaned_rows(spark, awkward_tables, target):
    # Synthetic data: a duplicate item, rows with nulls, and an orphaned refund.
    item = {"item_id": 40, "account_id": 1, "order_key": 5, "total": Decimal(3)}
    existing_rows = [
        [{"order_key": 5, "account_id": 1}, {"account_id": 2}],
        [item, item, {"item_id": 70}],
        [{"refund_id": 9, "account_id": 3, "order_key": 90}],
    ]
    tables = (
        frame(spark, name, rows) for name, rows in zip(TABLE_NAMES, existing_rows)
    )
    reload.import_warehouse(Warehouse(*tables), target)
    line = {
        "order_status": "Closed",
        "order_date": "2024-03-05T12:00:00Z",
        "total_amount": "8",
    }
    lines = frame(
        spark, "order_history", [line | {"line_id": n, "account_id": n} for n in (2, 4)]
    )
    refund_log = frame(spark, "refund_details", [])
    rules = read_rules(spark, awkward_tables)

    summary = reload.reload_accounts(lines, refund_log, rules, target)

    assert collect_sorted_tuples(summary) == [
        (None, "kept", 0, 0, 0, 0, 0),
        (1, "kept", 1, 2, 0, 6, 0),
        (2, "replaced", 1, 1, 0, 8, 0),
        (3, "kept", 0, 0, 0, 0, 0),
        (4, "added", 1, 1, 0, 8, 0),
    ]
    items = Warehouse.read(spark, target).items
    assert collect_sorted_tuples(items, "item_id", "order_key") == [
        (40, 5),
        (40, 5),
        (71, 91),
        (73, 92),
    ]


def test_single_account_reload_and_read_use_only_its_bucket(
    spark, awkward_tables, target
):
    reload.import_warehouse(Warehouse.read(spark, awkward_tables), target)
    before = Warehouse.read(spark, target)
    lines, refund_log = read_staged_exports(spark, awkward_tables)

    account_lines = lines.filter("account_id = 1")
    reload.reload_accounts(
        account_lines, refund_log, read_rules(spark, awkward_tables), target
    )

    written_buckets = Path(current_version(spark, target)).glob("wh_*/bucket=*")
    assert {bucket.name for bucket in written_buckets} == {"bucket=1"}
    after = Warehouse.read(spark, target)
    single_account = Warehouse.read(spark, target, account_id=1)
    for before_df, after_df, account_df in zip(before, after, single_account):
        assert_same_rows(
            after_df.filter("account_id != 1"), before_df.filter("account_id != 1")
        )
        assert_same_rows(account_df, after_df.filter("account_id = 1"))
        assert all("/bucket=1/" in file for file in account_df.inputFiles())
