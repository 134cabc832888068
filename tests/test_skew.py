"""Hot keys are distributed across tasks; row numbering and connected components handle worst-case inputs."""

from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartledger.operators.export_files import ORDER_FILE, read_order_files
from cartledger.operators.linking import connected_components
from cartledger.operators.numbering import number_rows
from cartledger.operators.ranges.selection import Ranges, Request
from cartledger.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys
from cartledger.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    frame,
    override_setting,
    collect_sorted_tuples,
)

ROW_COUNT = 30_000


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing, which hide skew in small datasets."""
    with (
        override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        override_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        override_setting(spark, HOT_KEY_ROWS_SETTING, "1000"),
    ):
        yield


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Return a DataFrame in which half of the rows are duplicates with key 0."""
    key_col = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 2_000)
    return spark.range(0, ROW_COUNT, numPartitions=32).select(
        key_col.alias("key"), F.lit(1).alias("value")
    )


def largest_task_share(df):
    partition_sizes = Counter(
        df.select("*", F.spark_partition_id()).toArrow().columns[-1].to_pylist()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_detects_only_hot_keys(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert collect_sorted_tuples(hot_keys.split(skewed)[1].distinct()) == [(0, 1)]
    assert not HotKeys.find(skewed.filter("key > 0"), ["key"])


def test_splits_many_hot_keys_without_inlining_them_in_query_plan(spark):
    df = spark.range(60_000).select((F.col("id") % 20_000).alias("key"))
    with override_setting(spark, HOT_KEY_ROWS_SETTING, "3"):
        non_hot_df, hot_df = HotKeys.find(df, ["key"]).split(df)
    assert (non_hot_df.count(), hot_df.count()) == (0, 60_000)
    assert len(hot_df._jdf.queryExecution().analyzed().toString()) < 5_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_single_range_of_large_account_is_distributed_across_tasks(spark):
    daily_df = spark.range(ROW_COUNT).select(
        F.lit(1).cast("long").alias("account_id"),
        F.lit(date(2024, 1, 1)).alias("day"),
        "id",
    )
    daily_df = materialize(daily_df)
    ranges = Ranges.requested(
        Request(1).as_table(spark), daily_df.withColumn("local_date", daily_df.day)
    )
    covered_df = ranges.covered(daily_df, by=["id"])
    assert covered_df.count() == ROW_COUNT
    assert largest_task_share(covered_df) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("labels", "is_large"), [(3, False), (ROW_COUNT, True)])
def test_account_is_large_only_with_many_distinct_rows(spark, labels, is_large):
    df = spark.range(ROW_COUNT).select(
        F.lit(1).cast("long").alias("account_id"),
        F.lit(date(2024, 1, 1)).alias("local_date"),
        (F.col("id") % labels).alias("label"),
    )
    assert (
        bool(Ranges.requested(Request(1).as_table(spark), df).large_accounts)
        == is_large
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_is_balanced_and_matches_unsalted_join(spark, skewed, how):
    first_key = 1 if how == "left_anti" else 0
    lookup_df = spark.range(first_key, 1_000).select(
        F.col("id").cast("int").alias("key"), "id"
    )
    unsalted_df = skewed.join(lookup_df, "key", how)
    salted_df = HotKeys.find(skewed, ["key"]).join(skewed, lookup_df, how)
    assert_same_rows(salted_df, unsalted_df)
    assert largest_task_share(salted_df) < 0.3 < 0.5 < largest_task_share(unsalted_df)


def test_group_totals_are_balanced_across_tasks(skewed):
    totals_df = HotKeys.find(skewed, ["key"]).with_totals(skewed, total=F.sum("value"))
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(totals_df, expected_df)
    assert largest_task_share(totals_df) < 0.3


def test_hot_and_non_hot_rows_can_be_processed_separately(spark, skewed):
    lookup_df = spark.range(1_000).select(F.col("id").alias("key"), "id")

    def transform(df, hot_keys):
        return hot_keys.join(
            hot_keys.with_totals(df, total=F.sum("value")), lookup_df, "left"
        )

    result_df = HotKeys.find(skewed, ["key"]).apart(skewed, transform)
    assert_same_rows(result_df, transform(skewed, HotKeys(["key"])))
    assert largest_task_share(result_df) < 0.3


def test_lost_shuffle_output_is_recomputed_with_same_partitioning(spark, skewed):
    totals_df = HotKeys.find(skewed, ["key"]).with_totals(skewed, total=F.sum("value"))
    with_partition_id_df = totals_df.withColumn("task", F.spark_partition_id())
    expected_counts = Counter(with_partition_id_df.collect())

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert Counter(with_partition_id_df.collect()) == expected_counts


def test_row_numbering_splits_duplicates_across_partitions(skewed):
    numbered_df = number_rows(skewed, "place", ["key"])
    keys = [key for (key,) in collect_sorted_tuples(skewed, "key")]
    assert collect_sorted_tuples(numbered_df, "place", "key") == list(enumerate(keys))
    assert largest_task_share(numbered_df) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_numbering_within_groups_that_span_partitions(spark):
    df = spark.range(ROW_COUNT).select(
        F.floor(F.log2(F.col("id") + 1)).alias("group"), F.xxhash64("id").alias("rank")
    )
    row_index = F.row_number().over(Window.partitionBy("group").orderBy("rank")) - 1
    expected_df = df.withColumn("place", row_index.cast("long"))
    assert_same_rows(number_rows(df, "place", ["rank"], within=["group"]), expected_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_one_large_file_is_parsed_by_many_tasks(spark):
    csv_text = "\n".join(["Order ID", *map(str, range(1, ROW_COUNT))])
    file_row = {
        "file_id": 1,
        "account_id": 1,
        "file_path": ORDER_FILE.name,
        "file_text": csv_text,
    }
    records_df = read_order_files(frame(spark, "export_files", [file_row]))
    assert collect_sorted_tuples(records_df, "record_no", "order_id") == [
        (n, str(n)) for n in range(1, ROW_COUNT)
    ]
    assert largest_task_share(records_df) < 0.3


def test_connected_components_of_long_chains_rings_and_stars(spark):
    nodes = Random(3).sample(range(-5_000, 5_000), 2_000)
    chain = nodes[:200]
    ring = sorted(nodes[200:260])
    star = sorted(nodes[260:])
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])] * 2
    edges += [(star[-1], node) for node in star]
    roots_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    components = map(sorted, (chain, ring, star))
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, comp[0]) for comp in components for node in comp[1:]
    )
