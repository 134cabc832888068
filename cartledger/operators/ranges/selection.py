"""Date range resolution and range joins against per-account daily aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.functions.dates import (
    days_spanned,
    month_number,
    month_start,
    one_year_before,
    year_label,
)
from cartledger.operators.frames import union_by_name
from cartledger.operators.joins import build_lookup_table
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import materialize

# Names of the two presets that are not calendar years.
ALL_TIME = "All time"
LAST_TWELVE_MONTHS = "Last 12 mo"

# Approximate number of daily rows covered by one range of a large account.
_ROWS_PER_RANGE = 2_000
# An approximate distinct label count is sufficient and keeps each account's sketch small.
_LABEL_COUNT_ERROR = 0.2

# Sentinel IDs for range join bins that are not a month number; see ``Ranges.covered``.
_ALL_DAYS, _WHOLE_MONTHS = -1, -2


class Request(NamedTuple):
    """An ad hoc date range request for one account. Both bounds are optional."""

    account_id: int
    date_from: date | None = None
    date_to: date | None = None

    @classmethod
    def parse(cls, text: str) -> Request:
        """Parse ``417``, ``417,2024-01-01,2024-06-30`` or ``417,,2024-06-30``."""
        account_id, *bounds = text.split(",")
        return cls(
            int(account_id), *(date.fromisoformat(b) if b else None for b in bounds)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this request as a single-row ``range_requests`` table with request ID 0."""
        return spark.range(0, 1, numPartitions=1).select(
            F.col("id").alias("request_id"),
            F.lit(self.account_id).cast("long").alias("account_id"),
            F.lit(self.date_from).cast("date").alias("date_from"),
            F.lit(self.date_to).cast("date").alias("date_to"),
        )


@dataclass(frozen=True)
class Ranges:
    """Inclusive date ranges (``account_id``, ``date_from``, ``date_to``), unique by ``keys``.

    ``busy_accounts`` have too many ranges for one task, and ``large_accounts`` too many daily rows.
    """

    frame: DataFrame
    keys: Sequence[str]
    busy_accounts: HotKeys = HotKeys(("account_id",))
    large_accounts: HotKeys = HotKeys(("account_id",))

    @classmethod
    def requested(cls, requests: DataFrame, daily_rows: DataFrame) -> Ranges:
        """Resolve the requests of accounts that have a ``local_date`` in ``daily_rows``.

        Null bounds default to the account's first or last purchase day; reversed ones are swapped.
        If there is a ``label`` column, rows with the same label and day count as one, since panels
        aggregate them. An account is then large only if it has both many labels and many rows.
        """
        join_keys = ["account_id"]
        n_rows = F.count("*") - F.count("request_id")
        label_columns = [name for name in daily_rows.columns if name == "label"]
        account_stats = build_lookup_table(
            union_by_name(
                daily_rows.select("account_id", "local_date", *label_columns), requests
            ),
            join_keys,
            first_day=F.min("local_date"),
            last_day=F.max("local_date"),
            n_requests=F.count("request_id"),
            n_rows=n_rows,
            n_labels=(
                F.approx_count_distinct("label", _LABEL_COUNT_ERROR)
                if label_columns
                else n_rows
            ),
        )
        bounds = F.coalesce("date_from", "first_day"), F.coalesce("date_to", "last_day")
        resolved = materialize(
            requests.join(
                account_stats.filter(F.col("first_day").isNotNull()), join_keys
            ).withColumns(
                {"date_from": F.least(*bounds), "date_to": F.greatest(*bounds)}
            )
        )
        n_grouped = F.least(
            "n_rows", F.col("n_labels") * days_spanned("first_day", "last_day")
        )
        n_joined = F.col("n_requests") * F.least(n_grouped, F.lit(_ROWS_PER_RANGE))
        skew_checks = [
            partial(HotKeys.among, resolved, join_keys, n)
            for n in (n_joined, n_grouped)
        ]
        ranges_df = resolved.select("request_id", "account_id", "date_from", "date_to")
        return cls(
            ranges_df,
            ["request_id"],
            *run_concurrently(requests.sparkSession, skew_checks),
        )

    @classmethod
    def presets(cls, purchases: DataFrame) -> Ranges:
        """Build per-account presets: all time, last twelve months and each year with a purchase.

        ``row_no`` follows that order, newest year first. Each preset is clamped to the account's
        first and last purchase day.
        """
        first_day = F.col("first_day")
        last_day = F.col("last_day")

        def build_preset(name: Column, start: Column, end: Column) -> Column:
            return F.struct(
                name.alias("preset"),
                F.greatest(start, first_day).alias("date_from"),
                F.least(end, last_day).alias("date_to"),
            )

        def build_year_preset(start: Column) -> Column:
            return build_preset(
                year_label(start), start, F.last_day(F.add_months(start, 11))
            )

        by_year = purchases.groupBy(
            "account_id", F.trunc("local_date", "year").alias("year")
        )
        account_stats = (
            by_year.agg(*_history_bounds())
            .groupBy("account_id")
            .agg(
                F.min(first_day).alias("first_day"),
                F.max(last_day).alias("last_day"),
                F.sort_array(F.collect_list("year"), asc=False).alias("years"),
            )
        )
        rolling_presets = F.array(
            build_preset(F.lit(ALL_TIME), first_day, last_day),
            build_preset(
                F.lit(LAST_TWELVE_MONTHS), one_year_before(last_day), last_day
            ),
        )
        exploded = F.posexplode(
            F.concat(rolling_presets, F.transform("years", build_year_preset))
        )
        ranges_df = account_stats.select("account_id", exploded).select(
            "account_id",
            "col.preset",
            (F.col("pos") + 1).alias("row_no"),
            "col.date_from",
            "col.date_to",
        )
        return cls(ranges_df, ["account_id", "preset"])

    def balanced_for(self, daily_rows: DataFrame) -> Ranges:
        """Detect ``large_accounts`` from ``daily_rows``; ``requested`` does this automatically."""
        large_accounts = HotKeys.find(daily_rows, ["account_id"], store_sample=True)
        return replace(self, large_accounts=large_accounts)

    @property
    def keys_and_ends(self) -> list[str]:
        """Grouping columns for metrics that also depend on the length of the range."""
        return [*self.keys, "date_from", "date_to"]

    def covered(
        self,
        daily: DataFrame,
        by: Sequence[str] = (),
        merge: Callable[[str], Column] = F.sum,
    ) -> DataFrame:
        """Join each range to the rows of ``daily`` that fall within it.

        ``daily`` has one row per ``account_id``, ``day`` and ``by``; other columns are measures.

        An account with very many ranges is salted across tasks, and its measures are also
        pre-aggregated by month (``day`` is then the 1st). Its rows are binned on the ``shelf``
        join key: one bin for all monthly aggregates, and one bin per month for daily rows. A range
        uses daily rows only for its first and last month, and monthly aggregates in between.
        """
        day = F.col("day")
        start = F.col("date_from")
        end = F.col("date_to")
        hot_keys = self.busy_accounts
        if not hot_keys:
            return self._meet(self.frame, daily).filter(day.between(start, end))

        measures = [
            name for name in daily.columns if name not in ("account_id", "day", *by)
        ]
        with_salt_counts = hot_keys.with_salt_count(daily, "shelf")
        is_hot = F.col("shelf") > 1
        monthly = (
            with_salt_counts.filter(is_hot)
            .groupBy("account_id", month_start(day).alias("day"), *by)
            .agg(
                F.lit(_WHOLE_MONTHS).alias("shelf"),
                *(merge(m).alias(m) for m in measures),
            )
        )
        day_bin = F.when(is_hot, month_number(day)).otherwise(_ALL_DAYS)
        binned_rows = with_salt_counts.withColumn("shelf", day_bin).unionByName(monthly)

        hot_bins = F.array(month_number(start), month_number(end), F.lit(_WHOLE_MONTHS))
        bins = F.when(is_hot, F.array_distinct(hot_bins)).otherwise(F.lit([_ALL_DAYS]))
        binned_ranges = hot_keys.with_salt_count(self.frame, "shelf").withColumn(
            "shelf", F.explode(bins)
        )
        is_interior_month = (day > F.last_day(start)) & (day < month_start(end))
        in_range = F.when(F.col("shelf") == _WHOLE_MONTHS, is_interior_month).otherwise(
            day.between(start, end)
        )
        return (
            self._meet(binned_ranges, binned_rows, "shelf")
            .filter(in_range)
            .drop("shelf")
        )

    def overlapping(self, spans: DataFrame) -> DataFrame:
        """Join each range to its account's overlapping ``first_day`` to ``last_day`` spans."""
        starts_by_end = F.col("first_day") <= F.col("date_to")
        reaches_start = F.col("last_day") >= F.col("date_from")
        return self.busy_accounts.join(self.frame, spans).filter(
            starts_by_end & reaches_start
        )

    def _meet(self, ranges: DataFrame, daily: DataFrame, *join_keys: str) -> DataFrame:
        """Join by account, salting large accounts' rows and replicating their ranges per salt."""
        if hot_keys := self.large_accounts:
            ranges = hot_keys.copy(ranges, "lane")
            daily = hot_keys.deal(daily, "lane")
            join_keys = (*join_keys, "lane")
        return self.busy_accounts.join(ranges, daily, also_on=join_keys).drop("lane")


def _history_bounds() -> list[Column]:
    return [
        F.min("local_date").alias("first_day"),
        F.max("local_date").alias("last_day"),
    ]
