"""Forecast monthly spend per category as annual item count x growth x seasonality x price.

Spend is noisy, since one expensive item can double a month's total. Item counts are much more
stable, so growth and seasonality are estimated from them. Both estimates are shrunk towards the
global values across all categories; the more items a category has, the weaker the shrinkage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.functions.dates import month_label, month_number
from cartledger.functions.money import sum_counts, money_sum, ratio
from cartledger.operators.frames import union_by_name
from cartledger.sources.scratch import materialize

MONTHS_PER_YEAR = 12

# Annual item count at which a category's own estimate and the global prior have equal weight.
_PRIOR_ITEMS = 10_000
# Yearly decay factor for the weight of historical prices.
_PRICE_DECAY = 0.7


def forecast_category_spend(
    items: DataFrame, first_month: date, months: int = 6
) -> DataFrame:
    """Forecast up to a year from ``first_month``, for categories with at least 12 active months.

    Only items before that month are used. ``last_year_spend`` is the seasonal naive baseline.
    """
    if not 1 <= months <= MONTHS_PER_YEAR:
        raise ValueError(f"months must lie between 1 and {MONTHS_PER_YEAR}")
    start = F.lit(first_month.replace(day=1))
    seasonal_history = materialize(
        _build_seasonal_history(_build_monthly_history(items, start))
    )
    global_seasonality, global_growth = _estimate_global_seasonality(seasonal_history)

    category_window = Window.partitionBy("category")

    def category_sum(name: str) -> Column:
        return F.sum(name).over(category_window)

    prior_items = F.lit(_PRIOR_ITEMS)
    seasonality = (
        F.col("usual_items") + prior_items * F.lit(global_seasonality)[F.col("ahead")]
    ) / (category_sum("usual_items") + prior_items)
    growth = (category_sum("comparable_items") + prior_items * global_growth) / (
        category_sum("earlier_items") + prior_items
    )
    price = ratio(category_sum("weighted_spend"), category_sum("weighted_items"))
    forecast = F.greatest(
        category_sum("last_year_items") * growth * seasonality * price, F.lit(0.0)
    )
    return (
        seasonal_history.withColumn("forecast", forecast)
        .filter(F.col("ahead") < months)
        .select(
            "category",
            month_label(F.add_months(start, "ahead")).alias("month"),
            "last_year_spend",
            "forecast",
        )
    )


def _build_monthly_history(items: DataFrame, start: Column) -> DataFrame:
    """Aggregate item count and spend by eligible category and months before the start (``ago``)."""
    months_ago = (month_number(start) - month_number("local_date")).alias("ago")
    category_window = Window.partitionBy("category")
    return (
        items.filter(F.col("local_date") < start)
        .groupBy("category", months_ago)
        .agg(F.count("*").alias("items"), money_sum("total").alias("spend"))
        .withColumns(
            {
                "active": F.count("*").over(category_window),
                "age": F.max("ago").over(category_window),
            }
        )
        .filter(F.col("active") >= MONTHS_PER_YEAR)
    )


def _build_seasonal_history(history: DataFrame) -> DataFrame:
    """Aggregate each category's history by calendar month, ``ahead`` 0-11 months from the start."""
    months_ago = F.col("ago")
    age = F.col("age")
    item_count = F.col("items")
    # Add a placeholder row per month of history, so that empty months are included in the means.
    month_spine = history.filter(months_ago == age).select(
        "category", age, F.explode(F.sequence(F.lit(1), age)).alias("ago")
    )
    weight = F.pow(F.lit(_PRICE_DECAY), months_ago / MONTHS_PER_YEAR)
    in_last_year = months_ago <= MONTHS_PER_YEAR
    in_year_before = months_ago.between(MONTHS_PER_YEAR + 1, 2 * MONTHS_PER_YEAR)
    return (
        union_by_name(history, month_spine)
        .groupBy("category", F.pmod(-months_ago, F.lit(MONTHS_PER_YEAR)).alias("ahead"))
        .agg(
            (sum_counts(item_count) / F.count_if(item_count.isNull())).alias(
                "usual_items"
            ),
            money_sum(F.when(in_last_year, F.col("spend"))).alias("last_year_spend"),
            sum_counts(F.when(in_last_year, item_count)).alias("last_year_items"),
            sum_counts(
                F.when(in_last_year & (months_ago + MONTHS_PER_YEAR <= age), item_count)
            ).alias("comparable_items"),
            sum_counts(F.when(in_year_before, item_count)).alias("earlier_items"),
            F.sum(weight * F.col("spend")).alias("weighted_spend"),
            F.sum(weight * item_count).alias("weighted_items"),
        )
    )


def _estimate_global_seasonality(
    seasonal_history: DataFrame,
) -> tuple[list[float], float]:
    """Return each month's share of annual items and year-over-year growth, across categories."""
    monthly_totals = (
        seasonal_history.groupBy("ahead")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("usual_items", "comparable_items", "earlier_items")
            )
        )
        .collect()
    )
    mean_items = {row.ahead: row.usual_items for row in monthly_totals}
    seasonality = [
        (
            mean_items[offset] / sum(mean_items.values())
            if mean_items
            else 1 / MONTHS_PER_YEAR
        )
        for offset in range(MONTHS_PER_YEAR)
    ]
    baseline_items = sum(row.earlier_items for row in monthly_totals)
    return seasonality, (
        sum(row.comparable_items for row in monthly_totals) / baseline_items
        if baseline_items
        else 1.0
    )
