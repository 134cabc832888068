"""Summaries of the item table: exact daily rollups, and sketches for non-additive measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartledger.functions.dates import month_label, year_label
from cartledger.functions.labels import band_number, is_late_night
from cartledger.functions.money import MONEY, money_sum
from cartledger.operators.order_lines import CLOSED

PRICE_PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers take 8 KiB and give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Below this magnitude, a double preserves cent precision.
_MAX_EXACT_DOUBLE_PRICE = 10**13
# Partial sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def to_rollup_cells(items: DataFrame) -> DataFrame:
    """Add the ``daily_rollup`` columns, treating each item as a single-item rollup cell."""
    return items.withColumns(
        {
            "band_no": band_number(F.col("total")),
            "items": F.lit(1),
            "free_items": (F.col("shipping_charge") <= 0).cast("int"),
            "spend": F.col("total"),
            "shipping": F.col("shipping_charge"),
        }
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll cells up to a coarser grain."""
    counts = [F.sum(name).alias(name) for name in ("items", "free_items")]
    return counts + [money_sum(name).alias(name) for name in ("spend", "shipping")]


def daily_rollup(items: DataFrame) -> DataFrame:
    """Aggregate additive measures by day, hour, category, payment method and price band."""
    dimensions = ("local_date", "local_hour", "category", "payment", "band_no")
    return to_rollup_cells(items).groupBy(*dimensions).agg(*rollup_aggregates())


def daily_categories(items: DataFrame) -> DataFrame:
    """Aggregate item count, late-night item count and spend by day and category."""
    return items.groupBy("local_date", "category").agg(
        F.count("*").alias("items"),
        F.count_if(is_late_night(F.col("local_hour"))).alias("late_items"),
        money_sum("total").alias("spend"),
    )


def order_daily_spend(items: DataFrame) -> DataFrame:
    """Sum spend by order and day, a grain that supports distinct order counts by date range."""
    return items.groupBy("order_key", "local_date").agg(
        money_sum("total").alias("spend")
    )


def daily_sketches(items: DataFrame) -> DataFrame:
    """Compute the item count and HyperLogLog sketches of orders and accounts for each day."""
    return items.groupBy("local_date").agg(
        F.count("*").alias("items"),
        F.hll_sketch_agg("order_key", _HLL_REGISTER_BITS).alias("orders"),
        F.hll_sketch_agg("account_id", _HLL_REGISTER_BITS).alias("accounts"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and accounts per day, month, year and overall.

    ``sketches`` is the output of ``daily_sketches``.
    """
    day = F.col("local_date")
    periods = F.map_from_arrays(
        F.lit(["day", "month", "year", "all"]),
        F.array(day.cast("string"), month_label(day), year_label(day), F.lit("all")),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_label"))
        .groupBy("grain", "period_label")
        .agg(
            F.sum("items").alias("items"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_est"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts_est"),
        )
    )


def price_quantiles(
    items: DataFrame, percentiles: Sequence[int] = PRICE_PERCENTILES
) -> DataFrame:
    """Compute approximate price quantiles by category and year; each is an observed price.

    The sketch stores doubles. Prices large enough to lose precision are recovered by a second
    scan, in which Parquet statistics skip the row groups that have no such prices.
    """
    fractions = [percent / 100 for percent in percentiles]
    total = F.col("total")
    group_keys = ["category", "year"]
    prices = items.withColumns(
        {"year": F.trunc("local_date", "year"), "estimate": total.cast("double")}
    )
    group_stats = prices.groupBy(*group_keys).agg(
        F.count("*").alias("items"),
        F.percentile_approx("estimate", fractions, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    large_prices = prices.filter(
        (total >= _MAX_EXACT_DOUBLE_PRICE) | (total <= -_MAX_EXACT_DOUBLE_PRICE)
    )
    exact_prices = large_prices.groupBy(*group_keys, "estimate").agg(
        F.min(total).alias("total")
    )
    price = F.coalesce(total, F.col("estimate").try_cast(MONEY)).alias("price")
    return (
        group_stats.select("*", quantiles.alias("pct", "estimate"))
        .join(exact_prices, [*group_keys, "estimate"], "left")
        .select("category", year_label("year").alias("year"), "pct", "items", price)
    )


def frequent_products(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all products with at least ``min_share`` of closed lines, and none below half that.

    A frequent-items sketch is built in one scan, so the long tail of products is never shuffled.
    With ``k`` counters, the count error is at most ``3.5 / k`` of all lines, which here is a
    quarter of ``min_share``.
    """
    max_tracked = F.lit(round(14 / min_share))
    top_k = F.lit(round(2 / min_share))
    product_code = F.col("product_code")
    sketch = F.call_function("approx_top_k_accumulate", product_code, max_tracked)
    combined_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    merged = (
        lines.filter((F.col("order_status") == CLOSED) & (product_code != ""))
        .select(product_code, (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        # Without a grouping key, an empty partition emits an empty sketch, which Spark fails on.
        .groupBy(F.lit("all"))
        .agg(F.sum("lines").alias("all_lines"), combined_sketch.alias("sketch"))
    )
    top_products = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    estimates = merged.select(
        F.inline(top_products).alias("product_code", "lines_est"), "all_lines"
    )
    return estimates.filter(F.col("lines_est") >= F.col("all_lines") * 0.75 * min_share)
