"""Test the refund rules against hand-computed cases."""

from datetime import date
from decimal import Decimal

import pytest

from cartledger.operators import order_lines, refunds
from tests.support import frame, collect_sorted_tuples

EARLY = "2024-05-20T10:00:00.000Z"
LATE = "2024-05-21T02:00:00.000Z"


def get_cleaned_refunds(spark, order_total, attempts):
    """Return one order's cleaned refunds from (refund date, creation date, amount[, status]) rows."""
    order = {"account_id": 1, "order_id": None}
    line = {
        "line_id": 1,
        "order_status": "Closed",
        "order_date": "2024-05-01T12:00:00Z",
    }
    refund_defaults = {"payment_status": "Completed", "disbursement_type": "Refund"}
    fields = ("refund_date", "creation_date", "refund_amount", "payment_status")
    lines = frame(
        spark, "order_history", [order | line | {"total_amount": order_total}]
    )
    rows = [
        order | refund_defaults | dict(zip(fields, attempt)) for attempt in attempts
    ]
    orders = order_lines.summarize_orders(order_lines.filter_valid_lines(lines))
    completed_refunds = refunds.filter_completed_refunds(
        frame(spark, "refund_details", rows)
    )
    return refunds.get_paid_refunds(
        refunds.match_and_cap_refunds(completed_refunds, orders), "order_id"
    )


@pytest.mark.parametrize(
    ("total", "attempts", "expected"),
    [
        pytest.param(
            "99", [(LATE, EARLY, "1"), (LATE, LATE, "2")] * 2, "2 2", id="last batch"
        ),
        pytest.param(
            "99", [(EARLY, EARLY, "1"), (LATE, LATE, "2")], "1 2", id="two payouts"
        ),
        pytest.param("99", [(None, None, "1"), ("", "", "2")], "1 2", id="no dates"),
        pytest.param(
            "99", [("", EARLY, "1"), ("", LATE, "2", "Failed")], "1", id="failed retry"
        ),
        pytest.param(
            "99", [("", EARLY, "1"), ("", EARLY[:19] + "Z", "2")], "2", id="text order"
        ),
        pytest.param("10", [("", "", "10.01")], "10.01", id="within tolerance"),
        pytest.param("10", [("", "", "10.010001")], "10", id="beyond tolerance"),
        pytest.param("10", [("", "", "5")] * 3, "3.33 3.33 3.33", id="scaled down"),
        pytest.param("0.01", [("", "", "7")] * 2, "0.01 0.01", id="scaled to a tie"),
        pytest.param(
            "-5", [("", "", "2"), ("", "", "-2")], "-2 2", id="claims add up to zero"
        ),
        pytest.param("-5", [("", "", "2")], "-5", id="negative total"),
    ],
)
def test_refund_amounts(spark, total, attempts, expected):
    amounts = collect_sorted_tuples(
        get_cleaned_refunds(spark, total, attempts), "amount"
    )
    assert amounts == [(Decimal(text),) for text in expected.split()]


def test_refund_date_falls_back_to_creation_date_then_order_date(spark):
    attempts = [
        ("2024-06-01", EARLY, "1"),
        ("2024", LATE, "2"),
        (None, "Not Available", "3"),
    ]
    assert collect_sorted_tuples(
        get_cleaned_refunds(spark, "99", attempts), "amount", "refund_date", "reason"
    ) == [
        (1, date(2024, 5, 31), "Unknown"),
        (2, date(2024, 5, 20), "Unknown"),
        (3, date(2024, 5, 1), "Unknown"),
    ]
