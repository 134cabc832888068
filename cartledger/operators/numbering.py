"""Consecutive row numbering, global or per group, that scales to large tables and groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.operators.frames import add_row_number
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number, ordered by ``order_by``, to each non-null ``within`` group.

    ``row_number`` would sort a whole group in one task. Instead, this range-partitions the rows
    evenly, numbers them per partition, and offsets them by the sizes of the preceding partitions.
    The partitions are materialized first: their boundaries are sampled, and counting and numbering
    must use the same boundaries, even after an executor is lost.
    """
    sort_keys = [*within, *order_by]
    partitioned = materialize(
        # The source partition id lets range partitioning split long runs of equal sort keys.
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            (F.monotonically_increasing_id() % _IDS_PER_PARTITION).alias("_place"),
        )
    )
    offset_df = (
        _with_group_offsets(partitioned, within)
        if within
        else _with_global_offsets(partitioned)
    )
    return offset_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def add_row_number_skew_aware(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``row_no`` per ``hot_keys.columns`` group, handling keys too large for one window."""

    def rank_subset(subset: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        if not subset_hot_keys:
            return add_row_number(subset, hot_keys.columns, order_by)
        numbered = number_rows(subset, "row_no", order_by, hot_keys.columns)
        return numbered.withColumn("row_no", (F.col("row_no") + 1).cast("int"))

    return hot_keys.apart(materialize(df) if hot_keys else df, rank_subset)


def _with_global_offsets(df: DataFrame) -> DataFrame:
    """Add row offsets, inlined as an array literal since there is only one per partition."""
    sizes = dict(df.groupBy("_slice").count().collect())
    prior_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = F.expr(
        f"array({', '.join(map(str, accumulate(prior_sizes, initial=0)))})"
    )
    return df.withColumn("_shift", offsets[F.col("_slice")])


def _with_group_offsets(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add a row offset for each group and partition.

    A group has at most one run of rows per partition, which bounds the window and the join keys.
    """
    runs = df.groupBy(*within, "_slice").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    running_count = F.sum("size").over(Window.partitionBy(*within).orderBy("_slice"))
    offset = running_count - 1 - F.col("last_place")
    return df.join(
        runs.select(*within, "_slice", offset.alias("_shift")), [*within, "_slice"]
    )
