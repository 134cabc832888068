"""Prepare the smaller side of a join to avoid shuffles and skew on the larger side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum in-memory size of a table that is broadcast to the executors.
BROADCAST_BYTES_SETTING = "spark.cartledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether a materialized table is within the broadcast threshold."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= int(threshold)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; otherwise leave it to be shuffled."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes) else df


def build_lookup_table(
    df: DataFrame, join_keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by ``join_keys`` for a join with a table that is skewed on those keys.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle, but a plain aggregate would be joined using its existing partitioning. Grouping by a
    struct forces Spark to shuffle the aggregated rows again.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(F.struct(*join_keys).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", *aggregates)
    )
