"""Skew-aware joins and per-group aggregates using key salting.

One business account, or the lines without an order ID, can be a third of all rows. Adaptive query
execution (AQE) does not help here: it cannot split a window partition, nor a join whose
partitioning the next step relies on. Hot keys are therefore detected up front from a small sample,
regardless of input size. If there are none, the plain join or window runs; otherwise only their
rows are salted. Sampling affects partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.operators.joins import broadcast_if_small, fits_broadcast
from cartledger.sources.scratch import materialize

# Row count threshold at which a key is salted across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.cartledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key exactly at the threshold.
_SAMPLE_HITS = 64
# Estimated size of one hot key in a broadcast table.
_KEY_BYTES = 48
_SALT = "_salt"
_SALTS = "_salts"
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for a single task. Falsy if there are none.

    Hot keys are held in the ``salts`` DataFrame, so there can be any number of them.
    """

    columns: Sequence[str]
    salts: DataFrame | None = None
    hot_rows_only: bool = False

    @classmethod
    def find(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        fan_out: int = 1,
        store_sample: bool = False,
    ) -> HotKeys:
        """Detect hot keys by sampling ``df``, weighting each row by ``fan_out``.

        If a key is hot, ``store_sample`` avoids a second scan. It writes the sampled keys to
        scratch storage, so do not use it for sensitive keys such as order IDs.
        """
        fraction = min(_SAMPLE_HITS / _max_rows_per_task(df, fan_out), 1.0)
        key_counts = (
            df.select(*columns).sample(fraction, seed=0).groupBy(*columns).count()
        )
        if store_sample:
            key_counts = materialize(key_counts)
        return cls.among(key_counts, columns, F.col("count") / fraction, fan_out)

    @classmethod
    def among(
        cls,
        key_counts: DataFrame,
        columns: Sequence[str],
        size: Column,
        fan_out: int = 1,
    ) -> HotKeys:
        """Detect hot keys from precomputed row counts, given by ``size``."""
        tasks = (size / _max_rows_per_task(key_counts, fan_out)).alias("tasks")
        hot_keys = key_counts.select(_key_hash(columns).alias(_KEY_HASH), tasks).filter(
            "tasks >= 1"
        )
        if hot_keys.isEmpty():
            return cls(columns)
        n_partitions = int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt_count = F.ceil(F.least(4 * F.max("tasks"), F.lit(8 * n_partitions))).cast(
            "int"
        )
        salts = materialize(hot_keys.groupBy(_KEY_HASH).agg(salt_count.alias(_SALTS)))
        return cls(columns, broadcast_if_small(salts, _KEY_BYTES))

    def __bool__(self) -> bool:
        return self.salts is not None

    def with_salt_count(self, df: DataFrame, count_column: str) -> DataFrame:
        """Add the number of salts for each row's key, which is 1 unless the key is hot."""
        if not self:
            return df.withColumn(count_column, F.lit(1))
        hashed = df.withColumn(_KEY_HASH, _key_hash(self.columns))
        salt_count = F.coalesce(_SALTS, F.lit(1)).alias(count_column)
        return hashed.join(self.salts, _KEY_HASH, "left").select(
            *df.columns, salt_count
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        with_counts = self.with_salt_count(df, _SALTS)
        is_hot = F.col(_SALTS) > 1
        return with_counts.filter(~is_hot).drop(_SALTS), with_counts.filter(
            is_hot
        ).drop(_SALTS)

    def apart(
        self, df: DataFrame, transform: Callable[[DataFrame, HotKeys], DataFrame]
    ) -> DataFrame:
        """Apply a per-key ``transform`` to regular and hot rows separately, then union the results.

        Each salted step needs its own shuffle, whereas unsalted steps share one. Isolating the hot
        keys avoids that overhead for all other rows.
        """
        if not self:
            return transform(df, self)
        regular_df, hot_df = self.split(df)
        regular_result = transform(regular_df, HotKeys(self.columns))
        return regular_result.unionByName(
            transform(hot_df, replace(self, hot_rows_only=True))
        )

    def deal(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row one of its key's salts, in ``salt_column``.

        Unlike a random salt, it is stable across task retries. Hashing the partition ID spreads
        out rows that are identical in every column.
        """
        salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.col(salt_column))
        return self.with_salt_count(df, salt_column).withColumn(salt_column, salt)

    def copy(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt of its key, with the salt in ``salt_column``."""
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col(salt_column) - 1))
        return self.with_salt_count(df, salt_column).withColumn(
            salt_column, exploded_salts
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join skewed ``df`` to a lookup with few rows per key (inner, left, semi or anti)."""
        join_keys = [*self.columns, *also_on]
        if not self:
            return df.join(lookup, join_keys, how)
        if self.hot_rows_only:
            _, lookup = self.split(lookup)
        salted = self.deal(df, _SALT).join(
            self.copy(lookup, _SALT), [*join_keys, _SALT], how
        )
        return salted.drop(_SALT)

    def join_stored(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
        row_bytes: Column | int = _KEY_BYTES,
    ) -> DataFrame:
        """Broadcast join a materialized lookup if it is small enough, otherwise use ``join``.

        AQE would also choose a broadcast join, but only after shuffling all the rows.
        """
        if fits_broadcast(lookup, row_bytes):
            return df.join(F.broadcast(lookup), [*self.columns, *also_on], how)
        return self.join(df, lookup, how, also_on)

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregates to every row. Keys must not be null."""
        if not self:
            window = Window.partitionBy(*self.columns)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.join(df, df.groupBy(*self.columns).agg(*agg_exprs))


def _max_rows_per_task(df: DataFrame, fan_out: int) -> int:
    threshold = df.sparkSession.conf.get(
        HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
    )
    return max(int(threshold) // fan_out, 2)


def _key_hash(columns: Sequence[str]) -> Column:
    """Hash the key columns as strings, so int and bigint join keys produce the same hash."""
    return F.xxhash64(F.lit(""), *(F.col(name).cast("string") for name in columns))
