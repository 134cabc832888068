"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by one aggregation replaces an outer join of several aggregates. It needs a
    single shuffle, and hot keys are partially aggregated before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` to aggregated rows; keep the first ``top`` per group if given."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    numbered = df.withColumn("row_no", F.row_number().over(window))
    return numbered if top is None else numbered.filter(F.col("row_no") <= top)
