"""The catalogue of named reports: run all of them, or one by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.concurrency import run_concurrently
from cartledger.functions.money import to_cents
from cartledger.operators import reports
from cartledger.operators.frames import add_row_number, union_by_name
from cartledger.operators.reports import BY_ORDER
from cartledger.sources.scratch import scratch_scope
from cartledger.sources.versions import publish_tables
from cartledger.sources.warehouse import Warehouse


class Report(NamedTuple):
    """A report definition: its compute function, ``pre_aggregate`` grain and row label column."""

    compute: Callable[[Warehouse, Sequence[str]], DataFrame]
    grain: str
    label: str | None = None


REPORTS = {
    "totals": Report(reports.totals, BY_ORDER),
    "yearly_spend_vs_refund": Report(reports.yearly_spend_vs_refund, BY_ORDER, "year"),
    "monthly_spend": Report(reports.monthly_spend, BY_ORDER, "month"),
    "category_spend": Report(reports.category_spend, "category", "category"),
    "day_of_week": Report(reports.day_of_week, "local_date", "weekday"),
    "hourly_items": Report(reports.hourly_items, "local_hour", "hour"),
    "late_night_share": Report(reports.late_night_share, "local_hour"),
    "refund_reasons": Report(reports.refund_reasons, BY_ORDER, "reason"),
    "payment_mix": Report(reports.payment_mix, "payment", "payment"),
    "price_bands": Report(reports.price_bands, "band", "band"),
    "top_spend_days": Report(reports.top_spend_days, "local_date", "date"),
    "refund_rate_by_category": Report(
        reports.refund_rate_by_category, BY_ORDER, "category"
    ),
}


def run_reports(
    warehouse: Warehouse, name: str | None = None, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Run all reports, or only the named one. Each result has its own schema and sort order."""
    if name is not None and name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; available: {', '.join(REPORTS)}")
    if name is not None:
        return {name: _run_sorted_report(REPORTS[name], warehouse, by)}
    aggregates = reports.pre_aggregate(warehouse, by)
    jobs = [
        partial(_run_sorted_report, report, aggregates[report.grain], by)
        for report in REPORTS.values()
    ]
    return dict(zip(REPORTS, run_concurrently(warehouse.items.sparkSession, jobs)))


def publish_reports(
    warehouse: Warehouse, target: str, name: str | None = None, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Publish each ``run_reports`` result as a table and return the tables read back."""
    with scratch_scope():
        results = run_reports(warehouse, name, by)
        return publish_tables(warehouse.items.sparkSession, target, results)


def unpivot_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot warehouse-wide reports to long format: one row per report, result row and measure."""
    return union_by_name(
        *(_unpivot_report(name, result) for name, result in results.items())
    )


def _run_sorted_report(
    report: Report, warehouse: Warehouse, by: Sequence[str]
) -> DataFrame:
    result = report.compute(warehouse, by)
    label = report.label
    sort_keys = (
        [*by, "row_no" if "row_no" in result.columns else label] if label else by
    )
    return result.orderBy(*sort_keys) if sort_keys else result


def _unpivot_report(name: str, result: DataFrame) -> DataFrame:
    label = REPORTS[name].label
    if "row_no" not in result.columns:
        result = (
            add_row_number(result, [], [label])
            if label
            else result.withColumn("row_no", F.lit(1))
        )
    measures = [column for column in result.columns if column not in ("row_no", label)]
    wide = result.select(
        F.lit(name).alias("report"),
        "row_no",
        (F.col(label).cast("string") if label else F.lit("")).alias("label"),
        *(to_cents(F.col(measure)).alias(measure) for measure in measures),
    )
    return wide.unpivot(["report", "row_no", "label"], measures, "measure", "value")
