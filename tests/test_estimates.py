"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartledger.operators.summaries import (
    PRICE_PERCENTILES,
    frequent_products,
    price_quantiles,
)
from cartledger.queries import insights
from tests.support import frame, read_rows, override_setting, collect_sorted_tuples


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, tables):
    keys_by_period = defaultdict(list)
    for item in read_rows(tables, "wh_items"):
        day = str(item["local_date"])
        for period in [
            ("day", day),
            ("month", day[:7]),
            ("year", day[:4]),
            ("all", "all"),
        ]:
            keys_by_period[period].append((item["order_key"], item["account_id"]))

    actual = collect_sorted_tuples(insights.approx_distinct_orders(spark, tables))

    assert [row[:2] for row in actual] == sorted(keys_by_period)
    for grain, label, item_count, *estimates in actual:
        assert item_count == len(keys_by_period[grain, label])
        for estimate, values in zip(estimates, zip(*keys_by_period[grain, label])):
            assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_price_quantiles(spark, tables):
    prices_by_group = defaultdict(list)
    for item in sorted(read_rows(tables, "wh_items"), key=lambda item: item["total"]):
        prices_by_group[item["category"], str(item["local_date"].year)].append(
            item["total"]
        )

    actual = collect_sorted_tuples(insights.approx_price_quantiles(spark, tables))

    expected_keys = [
        (*group, pct) for group in sorted(prices_by_group) for pct in PRICE_PERCENTILES
    ]
    assert [row[:3] for row in actual] == expected_keys
    for category, year, pct, item_count, price in actual:
        prices = prices_by_group[category, year]
        lower_rank = bisect_left(prices, price)
        upper_rank = bisect_right(prices, price)
        assert item_count == len(prices)
        assert lower_rank < upper_rank
        assert upper_rank >= (pct - 1) / 100 * item_count - 1
        assert lower_rank <= (pct + 1) / 100 * item_count + 1


def assert_frequency_estimates(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {code for code, n in exact_counts.items() if n >= total / 1_000} <= {
        row[0] for row in actual
    }
    for code, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[code] >= total / 2_000
        assert abs(estimate - exact_counts[code]) <= total / 2_000


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_frequent_products(spark, tables, adaptive):
    order_lines = read_rows(tables, "order_history")
    closed_lines = (line for line in order_lines if line["order_status"] == "Closed")
    exact_counts = Counter(
        line["product_code"] for line in closed_lines if line["product_code"]
    )
    with override_setting(spark, "spark.sql.adaptive.enabled", adaptive):
        assert_frequency_estimates(
            collect_sorted_tuples(insights.approx_frequent_products(spark, tables)),
            exact_counts,
        )


def test_frequent_products_when_long_tail_exceeds_sketch_capacity(spark):
    product_code = F.when(F.col("id") % 4 == 0, F.floor(F.sqrt("id") / 1.5)).otherwise(
        -F.col("id")
    )
    order_lines_df = spark.range(400_000).select(
        product_code.cast("string").alias("product_code"),
        F.lit("Closed").alias("order_status"),
    )
    actual = collect_sorted_tuples(frequent_products(order_lines_df))
    assert actual
    assert_frequency_estimates(
        actual, Counter(order_lines_df.toArrow()["product_code"].to_pylist())
    )


def test_price_quantiles_preserve_decimal_precision(spark):
    prices = sorted(
        ("1234567890123456.78", "9999999999999999.99", "-9999999999999.99", "0.10")
    )
    items = [
        {"category": p, "total": Decimal(p), "local_date": date(2024, 1, 1)}
        for p in prices
    ]
    medians = price_quantiles(frame(spark, "wh_items", items), [50])
    assert collect_sorted_tuples(medians, "category", "price") == [
        (price, Decimal(price)) for price in prices
    ]
