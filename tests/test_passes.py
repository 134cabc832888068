"""Test the scans and joins that write jobs execute, using Spark's SQL execution history."""

import re
from collections import Counter
from pathlib import Path

import pytest

from cartledger.cli import QUERIES
from cartledger.operators.ranges.activity import Activity
from cartledger.operators.ranges.selection import Ranges
from cartledger.plans.dashboard_data import export_dashboard_data, read_dashboard_data
from cartledger.sources.versions import published_versions
from cartledger.sources.warehouse import TABLE_NAMES, Warehouse
from tests.support import executions, read_rows, override_setting

# Maximum number of times each job may scan its largest table.
MAX_TABLE_SCANS = {
    "load_warehouse": ("order_history", 1),
    "reload_accounts": ("order_history", 1),
    "run_named_reports": ("wh_items", 2),
    "build_preset_dashboards": ("wh_items", 2),
    "build_requested_dashboards": ("wh_items", 2),
    "build_warehouse_dashboard": ("wh_items", 2),
    "publish_dashboard_pages": ("wh_items", 2),
    "range_kpis": ("wh_items", 2),
    "range_monthly_trend": ("wh_items", 2),
    "range_persona": ("wh_items", 2),
    "range_kept_vs_refunded": ("wh_items", 2),
    "range_spent_vs_refunded": ("wh_items", 2),
}


@pytest.mark.parametrize("name", MAX_TABLE_SCANS)
def test_jobs_respect_scan_limit_and_use_only_equi_joins(spark, sample_data, name):
    data_dir, (table, max_scans) = sample_data / "sf0.001", MAX_TABLE_SCANS[name]
    with override_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), executions(spark) as stats:
        QUERIES[name](spark, str(data_dir)).write.format("noop").mode(
            "overwrite"
        ).save()

    assert not Counter(
        filter(re.compile("NestedLoop|Cartesian").search, stats.operators)
    )
    assert (
        0
        < stats.rows_read(f"sf0.001/{table}.parquet")
        <= max_scans * len(read_rows(data_dir, table))
    )


@pytest.fixture
def activity(spark, sample_data):
    _, items, refunds = Warehouse.read(spark, str(sample_data / "sf0.001"))
    return Activity.of_accounts(items, refunds).with_stored_days()


def test_panel_reads_only_its_own_daily_aggregates(spark, activity):
    with executions(spark) as stats:
        daily_rows = activity.purchases_by("payment").collect()
    assert stats.rows_read("scratch-") == len(daily_rows)


@pytest.mark.usefixtures("every_key_hot")
def test_large_accounts_are_detected_in_one_scan(spark, activity):
    with executions(spark) as stats:
        assert (
            Ranges.presets(activity.cells)
            .balanced_for(activity.daily_rows())
            .large_accounts
        )
    assert stats.rows_read("wh_refunds.parquet") == activity.refunds.count()


def test_panels_reuse_materialized_order_and_refund_dates(activity):
    materialized = activity.with_stored_orders().with_stored_order_sums()
    for daily_df in (
        materialized.orders(),
        materialized.refunded(),
        materialized.orders_and_refunded(),
        materialized.reasons,
    ):
        assert set(daily_df.inputFiles()).isdisjoint(
            materialized.order_days.inputFiles()
        )


def test_refresh_scans_items_only_for_two_checks_summary_and_export(
    spark, sample_data, target
):
    with executions(spark) as stats:
        summary = QUERIES["refresh_dashboards"](
            spark, str(sample_data / "sf0.001"), target
        )
    assert (
        0
        < stats.rows_read("wh_items.parquet")
        <= 4 * sum(row.items for row in summary.collect())
    )


def test_export_and_read_of_split_histories_respect_scan_limits(
    spark, sample_data, target
):
    _, items, refunds = Warehouse.read(spark, str(sample_data / "sf0.001"))
    with executions(spark) as stats:
        export_dashboard_data(items, refunds, target, part_rows=20)
    assert 0 < stats.rows_read("wh_items.parquet") <= 3 * items.count()

    def count_documents(split):
        files = Path(target).glob(f"*/split={split}/part-*")
        return sum(len(file.read_bytes().splitlines()) for file in files)

    with executions(spark) as stats:
        read_dashboard_data(spark, target).collect()
    assert count_documents("true") > 0
    assert (
        0
        < stats.rows_read(target)
        <= count_documents("false") + 3 * count_documents("true")
    )


def test_reload_scans_existing_rows_only_to_aggregate_and_merge(
    spark, sample_data, target
):
    data_dir = sample_data / "sf0.001"
    with executions(spark) as stats:
        QUERIES["reload_accounts"](spark, str(data_dir), target)
    imported_version = published_versions(spark, target)[0]
    for table in TABLE_NAMES:
        assert (
            0
            < stats.rows_read(f"{imported_version}/{table}.parquet")
            <= 2 * len(read_rows(data_dir, table))
        )
