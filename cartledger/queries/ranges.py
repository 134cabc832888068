"""Dashboard panel queries, evaluated for every date range in the ``range_requests`` table.

If ``request`` is given, a query evaluates only that request and reads only its account's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.operators.ranges import breakdowns, figures, series
from cartledger.operators.ranges.activity import REASON, Activity
from cartledger.operators.ranges.selection import Ranges, Request
from cartledger.plans.dashboards import read_requests
from cartledger.sources.tables import read_table
from cartledger.sources.warehouse import Warehouse


def date_presets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the preset date ranges for each account's dashboard."""
    return Ranges.presets(Warehouse.read(spark, folder).items).frame


def range_kpis(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return spend, refunds, order counts and the ratios derived from them."""
    return figures.kpis(*_load_ranges_and_activity(spark, folder, request))


def range_habits(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return shopping days, spend per day, and the weekend and late-night percentages."""
    return figures.habits(*_load_ranges_and_activity(spark, folder, request))


def range_shipping(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return total shipping charges and the percentage of items shipped free."""
    return figures.shipping(*_load_ranges_and_activity(spark, folder, request))


def range_persona(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return the shopper persona for each date range."""
    return figures.persona(*_load_ranges_and_activity(spark, folder, request))


def range_kept_vs_refunded(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Split gross spend into kept and refunded amounts."""
    return figures.kept_vs_refunded(*_load_ranges_and_activity(spark, folder, request))


def range_streaks(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return the longest buying streak and the longest gap between purchases."""
    return figures.streaks(*_load_ranges_and_activity(spark, folder, request))


def range_monthly_trend(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return spend and order counts by month, including months with no purchases."""
    return series.monthly_trend(*_load_ranges_and_activity(spark, folder, request))


def range_spent_vs_refunded(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return spend and refunds by year or month."""
    return series.spent_vs_refunded(*_load_ranges_and_activity(spark, folder, request))


def range_category_trend(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return spend for the top six categories by year or month."""
    return series.category_trend(
        *_load_ranges_and_activity(spark, folder, request, "category")
    )


def range_peaks(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return the day and the month with the highest spend."""
    return series.peaks(*_load_ranges_and_activity(spark, folder, request))


def range_category_spend(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Rank categories by spend."""
    return breakdowns.category_spend(
        *_load_ranges_and_activity(spark, folder, request, "category")
    )


def range_top_two_categories(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return the top two categories and their combined share of spend."""
    return breakdowns.top_two_categories(
        *_load_ranges_and_activity(spark, folder, request, "category")
    )


def range_payment_mix(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return the eight most used payment methods."""
    return breakdowns.payment_mix(
        *_load_ranges_and_activity(spark, folder, request, "payment")
    )


def range_refund_reasons(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return the six most frequent refund reasons."""
    return breakdowns.refund_reasons(
        *_load_ranges_and_activity(spark, folder, request, REASON)
    )


def range_price_bands(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Count items in each of the six price bands."""
    return breakdowns.price_bands(
        *_load_ranges_and_activity(spark, folder, request, "band_no")
    )


def range_weekday_rhythm(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return spend and item counts for all seven days of the week."""
    return breakdowns.weekday_rhythm(*_load_ranges_and_activity(spark, folder, request))


def range_hourly_rhythm(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Return item counts for all 24 hours of the day."""
    return breakdowns.hourly_rhythm(
        *_load_ranges_and_activity(spark, folder, request, "local_hour")
    )


def range_cancelled_items(
    spark: SparkSession, folder: str, request: Request | None = None
) -> DataFrame:
    """Count cancelled order lines from the raw export, since the warehouse excludes them."""
    lines = read_table(spark, folder, "order_history")
    if request is None:
        return figures.cancelled_items(
            read_table(spark, folder, "range_requests"), lines
        )
    account_lines = lines.filter(lines["account_id"] == request.account_id)
    return figures.cancelled_items(request.as_table(spark), account_lines)


def _load_ranges_and_activity(
    spark: SparkSession, folder: str, request: Request | None, *labels: str
) -> tuple[Ranges, Activity]:
    requests, activity = read_requests(spark, folder, request)
    return Ranges.requested(
        requests, activity.daily_rows(labels)
    ), activity.for_requests(requests)
