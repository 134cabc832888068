"""Per-account daily aggregates that serve date range queries without joining to item rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.functions.dates import is_weekend
from cartledger.functions.labels import is_late_night
from cartledger.functions.money import money_sum
from cartledger.operators.frames import union_by_name
from cartledger.operators.orders import refunds_by_order_date
from cartledger.operators.summaries import to_rollup_cells, rollup_aggregates
from cartledger.session import session_settings
from cartledger.sources.scratch import materialize

# The daily total, plus the rollup dimensions by which panels break down purchases.
WHOLE_DAY = "whole_day"
FACETS = (WHOLE_DAY, "category", "payment", "band_no", "local_hour")
# The dimension by which a panel breaks down refunds.
REASON = "reason"

# Aggregate functions for the measures that do not use a plain sum.
_MEASURE_AGGREGATES = {"spend": money_sum, "shop_days": F.max}
# A task falls back to sorting by partition at this many open writers, so stay below the limit.
_FACET_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(FACETS) + 1)
}


@dataclass(frozen=True)
class Activity:
    """Purchases and refunds aggregated per ``account_id`` and ``day`` for the dashboard panels.

    ``cells`` has the daily rollup schema, and ``order_days`` has a row for each ``order_key`` and
    ``local_date`` with an item; both include ``account_id``. A single panel scans these once. For
    multiple panels, the ``with_stored_`` methods materialize the shared tables.
    """

    cells: DataFrame
    order_days: DataFrame
    refunds: DataFrame
    wanted_accounts: DataFrame | None = None
    stored_days: DataFrame | None = None
    stored_order_sums: DataFrame | None = None
    stored_dated_refunds: DataFrame | None = None

    @classmethod
    def of_accounts(cls, items: DataFrame, refunds: DataFrame) -> Activity:
        """Build per-account activity from the warehouse tables."""
        cells = to_rollup_cells(items)
        return cls(cells, cells, refunds)

    @classmethod
    def of_everyone(
        cls, daily: DataFrame, order_daily: DataFrame, refunds: DataFrame
    ) -> Activity:
        """Combine all accounts under id 0, using the stored rollups instead of the items."""
        tables = (daily, order_daily, refunds)
        return cls(
            *(table.withColumn("account_id", F.lit(0).cast("long")) for table in tables)
        )

    def for_requests(self, requests: DataFrame) -> Activity:
        """Filter to the requested accounts; Spark filters at the scan if it can broadcast them."""
        return replace(self, wanted_accounts=requests.select("account_id"))

    def with_stored_days(self) -> Activity:
        """Materialize all facets in one pass. Each panel reads only its facet's partition."""
        with session_settings(self.cells.sparkSession, _FACET_WRITER_SETTINGS):
            days = materialize(self._days(FACETS), partition_by=["facet"])
        return replace(self, stored_days=days)

    def with_stored_orders(self) -> Activity:
        """Materialize the distinct order days in one pass, and the requested accounts' refunds."""
        days = self.order_days.select(
            "account_id", "order_key", "local_date"
        ).distinct()
        refunds = self._wanted(self.refunds).select(
            "account_id", "order_key", "amount", "reason"
        )
        return replace(self, order_days=materialize(days), refunds=materialize(refunds))

    def with_stored_order_sums(self) -> Activity:
        """Materialize dated order and refund aggregates so that no panel rescans ``order_days``."""
        tables = self.orders_and_refunded(), self._dated_refunds(REASON)
        steps = [partial(materialize, table) for table in tables]
        sums, refunds = run_concurrently(self.cells.sparkSession, steps)
        return replace(self, stored_order_sums=sums, stored_dated_refunds=refunds)

    def daily_rows(
        self, dimensions: Sequence[str] = (*FACETS[1:], REASON)
    ) -> DataFrame:
        """Return the source rows of the panels that break down days by ``dimensions``.

        Each row has ``account_id`` and a hash of the dimensions as ``label``. Purchase rows also
        have ``local_date``.
        """
        purchases = self.cells if self.stored_days is None else self.stored_days
        dimension_hash = F.xxhash64(
            F.lit(""), *(name for name in dimensions if name != REASON)
        )
        rows = purchases.select(
            "account_id", "local_date", dimension_hash.alias("label")
        )
        if REASON not in dimensions:
            return rows
        return union_by_name(
            rows, self.refunds.select("account_id", F.xxhash64(REASON).alias("label"))
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Totals for each purchase day. Every measure is additive across days."""
        days = self._facet(
            WHOLE_DAY, "items", "free_items", "spend", "shipping", "late_items"
        )
        weekend_spend = F.when(is_weekend("day"), F.col("spend"))
        return days.withColumns({"weekend_spend": weekend_spend, "shop_days": F.lit(1)})

    def purchases_by(self, dimension: str) -> DataFrame:
        """Return spend and item counts per day and value of a rollup dimension."""
        return self._facet(dimension, dimension, "spend", "items")

    def orders(self, *measures: str) -> DataFrame:
        """Count the ``orders`` that have an item on ``day`` and last had one on ``previous_day``.

        Distinct order counts are not additive across days, but first occurrences are: an order
        counts in a period only on the day whose ``previous_day`` is null or before the period.
        Here and in ``refunded`` and ``orders_and_refunded``, the given ``measures`` of
        ``purchases`` are computed in the same pass over the items.
        """
        if measures and not self._cells_name_orders:
            return self._beside_purchases(self.orders(), measures)
        if not measures and self.stored_order_sums is not None:
            return self.stored_order_sums.filter("orders > 0").drop(
                "refunded", "refunded_orders"
            )
        order_window = Window.partitionBy("account_id", "order_key").orderBy("day")
        return (
            self._wanted(self._bought(measures))
            .groupBy("account_id", "order_key", "day")
            .agg(F.lit(1).alias("orders"), *_aggregate_measures(measures))
            .withColumn("previous_day", F.lag("day").over(order_window))
            .groupBy("account_id", "day", "previous_day")
            .agg(*_aggregate_measures(["orders", *measures]))
        )

    def refunded(self, *measures: str) -> DataFrame:
        """Return the refunded amount and number of refunded orders by order date."""
        if measures and self._cells_name_orders:
            return self._by_order_date(measures).drop("orders")
        # Materialized refunds have one row per order and reason.
        per_reason = self.stored_dated_refunds is not None
        order_count = F.count_distinct("order_key") if per_reason else F.count("*")
        refunded = (
            self._dated_refunds()
            .groupBy("account_id", _order_day())
            .agg(
                money_sum("refunded").alias("refunded"),
                order_count.alias("refunded_orders"),
            )
        )
        return self._beside_purchases(refunded, measures) if measures else refunded

    def orders_and_refunded(self, *measures: str) -> DataFrame:
        """Return ``orders`` and ``refunded`` as one table, in one pass over ``order_days``."""
        if measures and not self._cells_name_orders:
            return self._beside_purchases(self.orders_and_refunded(), measures)
        if not measures and self.stored_order_sums is not None:
            return self.stored_order_sums
        return self._by_order_date(measures, "previous_day")

    @cached_property
    def reasons(self) -> DataFrame:
        """Refund counts by reason and order date."""
        return (
            self._dated_refunds(REASON)
            .groupBy("account_id", _order_day(), "reason")
            .agg(F.sum("refunds").alias("refunds"))
        )

    @cached_property
    def streaks(self) -> DataFrame:
        """Runs of consecutive purchase days, each with the preceding purchase day, if any."""
        account_window = Window.partitionBy("account_id").orderBy("day")
        days = self.purchases.select(
            "account_id",
            "day",
            F.lag("day").over(account_window).alias("previous_day"),
            # Gaps and islands: the date minus its row number is constant over consecutive days.
            F.date_sub("day", F.row_number().over(account_window)).alias("run"),
        )
        follows_gap = F.datediff("day", "previous_day") > 1
        return days.groupBy("account_id", "run").agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min(F.when(follows_gap, F.col("previous_day"))).alias("previous_day"),
        )

    @property
    def _cells_name_orders(self) -> bool:
        return self.order_days is self.cells

    def _beside_purchases(self, daily: DataFrame, measures: Sequence[str]) -> DataFrame:
        return union_by_name(
            self.purchases.select("account_id", "day", *measures), daily
        )

    def _bought(self, measures: Sequence[str]) -> DataFrame:
        derived = {"late_items": _late_night_items(), "shop_days": F.lit(1)}
        columns = (
            derived[name].alias(name) if name in derived else name for name in measures
        )
        return self.order_days.select(
            "account_id", "order_key", _purchase_day(), *columns
        )

    def _by_order_date(self, measures: Sequence[str], *group_cols: str) -> DataFrame:
        refunds = self.refunds.select("account_id", "order_key", "amount")
        # Refunds have a null day, so they sort first and the first purchase's lag stays null.
        order_window = Window.partitionBy("order_key", "account_id").orderBy("day")
        dated = (
            union_by_name(self._bought(measures), refunds)
            .groupBy("order_key", "account_id", "day")
            .agg(*_aggregate_measures(["amount", *measures]))
            .withColumn(
                "order_date", F.min("day").over(Window.partitionBy("order_key"))
            )
            .filter(F.col("order_date").isNotNull())
        )
        day = F.coalesce("day", "order_date").alias("day")
        return (
            self._wanted(dated)
            .withColumn("previous_day", F.lag("day").over(order_window))
            .groupBy("account_id", day, *group_cols)
            .agg(
                F.count("day").alias("orders"),
                money_sum("amount").alias("refunded"),
                F.count("amount").alias("refunded_orders"),
                *_aggregate_measures(measures),
            )
        )

    def _dated_refunds(self, *group_cols: str) -> DataFrame:
        if self.stored_dated_refunds is not None:
            return self.stored_dated_refunds
        return refunds_by_order_date(
            self.order_days, self._wanted(self.refunds), *group_cols
        )

    def _facet(self, facet: str, *columns: str) -> DataFrame:
        days = self._days([facet]) if self.stored_days is None else self.stored_days
        return days.filter(F.col("facet") == facet).select(
            "account_id", _purchase_day(), *columns
        )

    def _days(self, facets: Sequence[str]) -> DataFrame:
        keys = ["account_id", "local_date"]
        dimensions = [f for f in facets if f != WHOLE_DAY]
        grouping_sets = [keys if f == WHOLE_DAY else [*keys, f] for f in facets]
        facet_names = (
            F.when(F.grouping(dimension) == 0, dimension) for dimension in dimensions
        )
        days = self.cells.groupingSets(grouping_sets, *keys, *dimensions).agg(
            F.coalesce(*facet_names, F.lit(WHOLE_DAY)).alias("facet"),
            *rollup_aggregates(),
            F.sum(_late_night_items()).alias("late_items"),
        )
        return self._wanted(days)

    def _wanted(self, df: DataFrame) -> DataFrame:
        if self.wanted_accounts is None:
            return df
        return df.join(self.wanted_accounts, "account_id", "left_semi")


def orders_new_since(start: Column) -> Column:
    """Return an ``Activity.orders`` row's count, or null if already counted since ``start``."""
    previous_day = F.col("previous_day")
    return F.when(previous_day.isNull() | (previous_day < start), F.col("orders"))


def _aggregate_measures(measures: Sequence[str]) -> list[Column]:
    return [_MEASURE_AGGREGATES.get(name, F.sum)(name).alias(name) for name in measures]


def _late_night_items() -> Column:
    return F.when(is_late_night(F.col("local_hour")), F.col("items"))


def _purchase_day() -> Column:
    return F.col("local_date").alias("day")


def _order_day() -> Column:
    return F.col("order_date").alias("day")
