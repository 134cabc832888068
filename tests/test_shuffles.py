"""Refresh steps shuffle few rows and return exact results for any keys and names."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartledger.functions.key_sets import bitmap_word_index, bitmap_count_distinct
from cartledger.operators.joins import BROADCAST_BYTES_SETTING
from cartledger.operators.quality import constraint_violations
from cartledger.plans.dashboard_data import (
    export_dashboard_data,
    compute_initial_figures,
    read_dashboard_data,
)
from cartledger.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    executions,
    frame,
    override_setting,
    collect_sorted_tuples,
)

ROW_COUNT = 8_000
DAY = date(2024, 1, 1)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def refunds(spark):
    refund = {
        "refund_id": 0,
        "account_id": 0,
        "order_key": 0,
        "amount": Decimal(1),
        "reason": "R",
    }
    return frame(spark, "wh_refunds", [refund])


def make_items_df(spark, account_ids, per_order=2):
    defaults = {
        "local_date": DAY,
        "local_hour": 1,
        "total": Decimal(2),
        "shipping_charge": Decimal(0),
    }
    rows = [
        defaults
        | {"item_id": n, "account_id": account_id, "order_key": n // per_order}
        | {"category": f"C{n % 4}", "payment": f"P{min(n % 5, 2)}"}
        for n, account_id in enumerate(account_ids)
    ]
    return frame(spark, "wh_items", rows)


def test_large_account_adds_no_shuffle_for_other_accounts(spark, refunds, target):
    items_df = make_items_df(
        spark, [0 if n < 150 else n // 50 for n in range(ROW_COUNT)]
    )
    with executions(spark) as metrics:
        export_dashboard_data(items_df, refunds, target, part_rows=100)
    assert ROW_COUNT <= metrics.rows_shuffled < 1.5 * ROW_COUNT
    assert read_dashboard_data(spark, target).count() == ROW_COUNT + 1


@pytest.mark.parametrize("part_rows", [ROW_COUNT, 1_000])
def test_initial_figures_do_not_shuffle_entries_or_orders(
    spark, refunds, target, part_rows
):
    export_dashboard_data(
        make_items_df(spark, [0] * ROW_COUNT), refunds, target, part_rows=part_rows
    )
    with executions(spark) as metrics:
        figures = compute_initial_figures(read_dashboard_data(spark, target)).collect()
    assert figures == [
        (
            0,
            DAY,
            DAY,
            ROW_COUNT,
            ROW_COUNT // 2,
            2 * ROW_COUNT,
            1,
            2 * ROW_COUNT - 1,
            "C0",
            "P2",
            "R",
        )
    ]
    assert 0 < metrics.rows_shuffled < ROW_COUNT / 10


@pytest.mark.usefixtures("every_key_hot")
def test_entries_are_unchanged_when_names_exceed_broadcast_limit(
    spark, refunds, target
):
    items_df = make_items_df(spark, [0] * 30 + [1] * 3)
    export_dashboard_data(items_df, refunds, target)
    expected = read_dashboard_data(spark, target).toArrow()
    with override_setting(spark, BROADCAST_BYTES_SETTING, "0"), executions(
        spark
    ) as metrics:
        export_dashboard_data(items_df, refunds, target, part_rows=3)
        actual = read_dashboard_data(spark, target).toArrow()
    assert "BroadcastExchange" not in metrics.operators
    assert_same_rows(actual, expected)


def test_uniqueness_check_does_not_shuffle_one_row_per_key(spark, refunds):
    items_df = make_items_df(spark, [0] * ROW_COUNT, per_order=ROW_COUNT)
    orders_df = frame(
        spark, "wh_orders", [{"order_key": 0, "account_id": 0, "order_date": DAY}]
    )

    def check_duplicate_keys(df):
        violations_df = constraint_violations(Warehouse(orders_df, df, refunds))
        result = violations_df.filter(
            "rule_name = 'repeated_key' AND table_name = 'wh_items'"
        ).first()
        return result.checked, result.violations

    with executions(spark) as metrics:
        assert check_duplicate_keys(items_df) == (ROW_COUNT, 0)
    assert 0 < metrics.rows_shuffled < ROW_COUNT / 10
    assert check_duplicate_keys(
        items_df.union(items_df.filter("item_id IN (63, 64)"))
    ) == (ROW_COUNT + 2, 2)
    null_key_df = items_df.limit(1).withColumn("item_id", F.lit(None).cast("long"))
    assert check_duplicate_keys(items_df.union(null_key_df)) == (ROW_COUNT + 1, 0)


def test_bitmap_count_distinct_is_exact_across_int64_range(spark):
    keys = {*range(-130, 130), -(2**63), 2**63 - 1, *(2**power for power in range(63))}
    orders_df = frame(
        spark, "wh_orders", [{"order_key": key} for key in [*keys, *keys, None]]
    )
    key_col = F.col("order_key")
    counts_df = orders_df.groupBy(bitmap_word_index(key_col)).agg(
        bitmap_count_distinct(key_col).alias("keys")
    )
    assert counts_df.agg(F.sum("keys")).first()[0] == len(keys)
