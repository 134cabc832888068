"""Refund delays and per-category refund rates across all accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.functions.categories import RuleSet
from cartledger.functions.dates import year_label
from cartledger.functions.money import sum_counts, money_sum, ratio, ratio_or_zero
from cartledger.operators.order_lines import (
    ORDER_ID_COLUMNS,
    build_items_with_order_id,
    filter_valid_lines,
    summarize_orders,
)
from cartledger.operators.refunds import filter_completed_refunds, match_and_cap_refunds


def refund_delays(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Summarize days from order to refund per reason, with exact quantiles from a histogram."""
    payouts = refunds.groupBy("order_key", "reason", "refund_date").agg(
        F.count("*").alias("refunds"), money_sum("amount").alias("amount")
    )
    count, days = F.col("refunds"), F.col("days")
    in_later_month = F.col("refund_date") > F.last_day("order_date")
    histogram = (
        payouts.join(orders, "order_key")
        .groupBy("reason", F.datediff("refund_date", "order_date").alias("days"))
        .agg(
            F.sum(count).alias("refunds"),
            F.sum("amount").alias("amount"),
            F.sum(F.when(in_later_month, count)).alias("later_month"),
        )
    )
    window = Window.partitionBy("reason")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(count).over(window.orderBy(days)),
            "in_all": F.sum(count).over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, days))

    return cumulative.groupBy("reason").agg(
        F.sum(count).alias("refunds"),
        money_sum("amount").alias("amount"),
        ratio(F.sum(days * count), F.sum(count)).alias("mean_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
        sum_counts("later_month").alias("later_month"),
    )


def category_refunds(
    lines: DataFrame, refund_log: DataFrame, rules: RuleSet
) -> DataFrame:
    """Estimate refund rates by order year and category from raw exports, across all accounts.

    Refund shares are linear in an item's total, so each order's lines are pre-aggregated by
    category. That leaves at most one row per rule for even the largest order.
    """
    order_window = Window.partitionBy(*ORDER_ID_COLUMNS)
    order_categories = (
        build_items_with_order_id(lines, rules)
        .groupBy(*ORDER_ID_COLUMNS, "category")
        .agg(
            F.count("*").alias("items"),
            money_sum("total").alias("spend"),
            F.min("local_date").alias("first_day"),
        )
        .withColumns(
            {
                "year": year_label(F.min("first_day").over(order_window)),
                "weight": ratio_or_zero(
                    F.col("spend"), F.sum("spend").over(order_window)
                ),
            }
        )
    )
    refunds = match_and_cap_refunds(
        filter_completed_refunds(refund_log),
        summarize_orders(filter_valid_lines(lines)),
    )
    order_refunds = refunds.groupBy(*ORDER_ID_COLUMNS).agg(
        money_sum("amount").alias("refunded")
    )
    estimated_refund = F.coalesce(
        F.sum(F.col("weight") * F.col("refunded")), F.lit(0.0)
    )
    return (
        order_categories.join(order_refunds, list(ORDER_ID_COLUMNS), "left")
        .groupBy("year", "category")
        .agg(
            F.sum("items").alias("items"),
            money_sum("spend").alias("spend"),
            estimated_refund.alias("refunded_est"),
            ratio(estimated_refund * 100, F.sum("spend")).alias("refund_pct_est"),
        )
    )
