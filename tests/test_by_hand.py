"""Tests for reports and range panels against hand-computed results.

The small synthetic order history covers days with tied spend, a credit, an order that spans
two months, and a leap day.
"""

from datetime import date
from decimal import Decimal

import pytest

from cartledger.cli import QUERIES
from cartledger.operators.ranges.selection import Request
from cartledger.queries import ranges, reporting
from tests.support import collect_sorted_tuples, write_rows

DEC_31, FEB_28, FEB_29, MAR_1 = map(
    date.fromisoformat, ("2023-12-31", "2024-02-28", "2024-02-29", "2024-03-01")
)
ITEM_COLUMNS = (
    "order_key local_date local_hour category payment total shipping_charge".split()
)
ITEMS = [
    (1, DEC_31, 23, "Books", "Visa", Decimal(30), Decimal(0)),
    (2, FEB_28, 4, "Toys", "Cash", Decimal(10), Decimal(2)),
    (2, FEB_28, 4, "Books", "Cash", Decimal(20), Decimal(0)),
    (3, FEB_29, 3, "Toys", "Visa", Decimal(25), Decimal(0)),
    (3, MAR_1, 21, "Gifts", "Visa", Decimal(-5), Decimal(0)),
]
REFUNDS = [(2, Decimal(6), "Broken"), (2, Decimal(9), "Late"), (99, Decimal(1), "Late")]

EXPECTED_REPORTS = {
    "totals": ["80.00 16.00 64.00 3 5 26.67 20.0"],
    "yearly_spend_vs_refund": ["2023 30.00 0.00 1", "2024 50.00 15.00 2"],
    "monthly_spend": ["2023-12 30.00 1 1", "2024-02 55.00 2 3", "2024-03 -5.00 1 1"],
    "category_spend": [
        "Books 50.00 2 25.00 1",
        "Gifts -5.00 1 -5.00 3",
        "Toys 35.00 2 17.50 2",
    ],
    "day_of_week": ["Fri -5.00 1 4", "Sun 30.00 1 1", "Thu 25.00 1 3", "Wed 30.00 2 2"],
    "hourly_items": ["3 1 25.00", "4 2 30.00", "21 1 -5.00", "23 1 30.00"],
    "late_night_share": ["40.0"],
    "refund_reasons": ["Broken 1 6.00 2", "Late 2 10.00 1"],
    "payment_mix": ["Cash 2 30.00 2", "Visa 3 50.00 1"],
    "price_bands": ["$10-25 2 2", "$25-50 2 3", "<$10 1 1"],
    "top_spend_days": [
        *("2023-12-31 30.00 1 1", "2024-02-28 30.00 2 2"),
        *("2024-02-29 25.00 1 3", "2024-03-01 -5.00 1 4"),
    ],
    "refund_rate_by_category": [
        *(
            "Books 50.00 10.00 20.0 1",
            "Gifts -5.00 0.00 0.0 3",
            "Toys 35.00 5.00 14.3 2",
        ),
    ],
}

# The requested range is 22 January to 1 March 2024 (40 days), passed with start and end swapped.
EXPECTED_PANELS = {
    "range_kpis": ["2024-01-22 2024-03-01 50.00 15.00 35.00 2 4 1 30 25 16.6667"],
    "range_habits": ["40 3 7.5 1.25 0 25"],
    "range_shipping": ["2.00 75"],
    "range_persona": ["The Nocturnal Selective Keeper False"],
    "range_kept_vs_refunded": ["Kept 35.00 70", "Refunded 15.00 30"],
    "range_streaks": ["3 1"],
    "range_peaks": ["2024-02-28 30.00 2024-02 55.00"],
    "range_monthly_trend": ["2024-01 0.00 0", "2024-02 55.00 2", "2024-03 -5.00 1"],
    "range_spent_vs_refunded": [
        "2024-01 0.00 0.00",
        "2024-02 55.00 15.00",
        "2024-03 -5.00 0.00",
    ],
    "range_category_spend": ["Books 20.00 1 2", "Gifts -5.00 1 3", "Toys 35.00 2 1"],
    "range_top_two_categories": ["Toys 35.00 Books 20.00 110"],
    "range_payment_mix": ["Cash 2 1 50", "Visa 2 2 50"],
    "range_refund_reasons": ["Broken 1 1", "Late 1 2"],
}
# For each zero-filled panel: the expected non-zero rows and the total row count.
EXPECTED_DENSE_PANELS = {
    "range_category_trend": (
        ["Books 2024-02 2 20.00", "Gifts 2024-03 3 -5.00", "Toys 2024-02 1 35.00"],
        9,
    ),
    "range_weekday_rhythm": (["2 Wed 30.00 2", "3 Thu 25.00 1", "4 Fri -5.00 1"], 7),
    "range_hourly_rhythm": (["3 1 True", "4 2 False", "21 1 False"], 24),
}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    account_fields = {"account_id": 1}
    orders = [
        {"order_key": key, "order_date": day} for key, day, *_ in ITEMS[:1] + ITEMS[2:4]
    ]
    refunds = [dict(zip(("order_key", "amount", "reason"), row)) for row in REFUNDS]
    items = [dict(zip(ITEM_COLUMNS, row)) for row in ITEMS]
    for table_name, rows in {
        "wh_orders": orders,
        "wh_items": items,
        "wh_refunds": refunds,
    }.items():
        write_rows(data_dir, table_name, [account_fields | row for row in rows])
    return str(data_dir)


def format_rows(df):
    def format_value(value):
        return f"{value:g}" if isinstance(value, float) else str(value)

    return [
        " ".join(map(format_value, row))
        for row in collect_sorted_tuples(df.drop("account_id", "request_id"))
    ]


def run_panel_query(spark, data_dir, name):
    return QUERIES[name](spark, data_dir, Request.parse("1,2024-03-01,2024-01-22"))


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(spark, history, name):
    assert format_rows(QUERIES[name](spark, history)) == EXPECTED_REPORTS[name]


@pytest.mark.parametrize("name", EXPECTED_PANELS)
def test_panel(spark, history, name):
    assert format_rows(run_panel_query(spark, history, name)) == EXPECTED_PANELS[name]


@pytest.mark.parametrize("name", EXPECTED_DENSE_PANELS)
def test_dense_panel(spark, history, name):
    panel_df = run_panel_query(spark, history, name)
    measure = "items" if "items" in panel_df.columns else "spend"
    assert (
        format_rows(panel_df.filter(f"{measure} != 0")),
        panel_df.count(),
    ) == EXPECTED_DENSE_PANELS[name]


def test_range_price_bands_exclude_credits(spark, history):
    bands = collect_sorted_tuples(
        run_panel_query(spark, history, "range_price_bands"), "band_no", "items"
    )
    assert [item_count for _, item_count in bands] == [0, 2, 1, 0, 0, 0]


def test_range_peaks_rank_empty_month_above_negative_spend(spark, history):
    peaks_df = ranges.range_peaks(spark, history, Request(1, date(2024, 4, 2)))
    assert format_rows(peaks_df) == ["2024-03-01 -5.00 2024-04 0.00"]


def test_empty_warehouse_returns_only_global_aggregates(spark, empty_tables):
    measures = collect_sorted_tuples(
        reporting.run_named_reports(spark, empty_tables), "measure", "value"
    )
    null_measures = (
        "gross_spend refunded net_spend avg_order_value refund_rate_pct late_night_pct"
    )
    assert dict(measures) == {"orders": 0, "items": 0} | dict.fromkeys(
        null_measures.split()
    )
