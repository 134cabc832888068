"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from cartledger.cli import QUERIES
from cartledger.queries import cleaning, reporting
from tests.support import override_setting

READ_ONLY_QUERIES = [
    name for name, query in QUERIES.items() if "target" not in query.__annotations__
]

# These queries end in a global aggregation that produces only a few warehouse-wide counts.
SINGLE_FINAL_TASK_QUERIES = {"check_warehouse_constraints", "defaulted_field_counts"}


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain_query(query):
        query(spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield explain_query


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_forced_broadcast_cross_join_python_udf_or_single_partition(plan_of, name):
    plan = plan_of(QUERIES[name])
    assert not re.findall("Broadcast|Cartesian|Python|Pandas", plan)
    assert ("SinglePartition" in plan) == (name in SINGLE_FINAL_TASK_QUERIES)


def test_status_filter_is_pushed_down(plan_of):
    assert "EqualTo(order_status,Closed)" in plan_of(cleaning.clean_order_lines)
    assert "EqualTo(payment_status,Completed)" in plan_of(
        cleaning.dedupe_refund_batches
    )


def test_scans_prune_unused_columns(plan_of):
    assert "product_name" not in plan_of(cleaning.clean_refunds)
    assert "struct<account_id:bigint,local_hour:int>" in plan_of(
        reporting.late_night_share
    )


def test_top_days_are_pruned_before_the_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(reporting.top_spend_days))
