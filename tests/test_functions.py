"""Test column expressions against hand-computed values and Python's exact arithmetic."""

import math
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cartledger.functions import (
    categories,
    dates,
    labels,
    money,
    parsing,
    payments,
    privacy,
)
from cartledger.functions.categories import Rule, RuleSet
from tests.support import evaluate, override_setting

VALUE_COLUMN = "value"


def assert_function_results(spark, function, cases):
    actual = evaluate(spark, function(F.col(VALUE_COLUMN)), value=list(cases))
    assert dict(zip(cases, actual)) == cases


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with override_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_number(spark):
    valid = {
        "12.5": "12.5",
        " -3 ": "-3",
        "+7.": "7",
        ".5": "0.5",
        "1.25E1": "12.5",
        "5e-1": "0.5",
        "1e+0002": "100",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.0000004" + "9" * 50: "0",
        "0" * 60 + "1": "1",
        "999999999.999999": "999999999.999999",
        "999999999.9999999": "1000000000",
        "1e-500": "0",
        "1e-999999999": "0",
        "0e99": "0",
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1e9",
        "-1000000000",
        "1e999999999",
        "$1",
    ]
    invalid += [
        "1,234.5",
        "1_000",
        "1.0d",
        "NaN",
        "Infinity",
        "0x10",
        "٣",
        "\t1",
        "1\n",
    ]
    cases = {text: Decimal(number) for text, number in valid.items()}
    assert_function_results(spark, parsing.parse_number, cases | dict.fromkeys(invalid))


def test_parse_quantity(spark):
    cases = {
        None: 1,
        "": 1,
        "x": 1,
        "0": 1,
        "1e-7": 1,
        "0.5": 0,
        "2.9": 2,
        "-1.5": -1,
        "48": 48,
    }
    assert_function_results(spark, parsing.parse_quantity, cases)


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_instant(spark):
    valid = {
        "2024-02-29": utc_datetime(2024, 2, 29),
        "2024-05-01T14:03:22Z": utc_datetime(2024, 5, 1, 14, 3, 22),
        "2024-05-01 14:03:22": utc_datetime(2024, 5, 1, 14, 3, 22),
        "2024-05-01T14:03:22.25+05:30": utc_datetime(2024, 5, 1, 8, 33, 22, 250_000),
        "1970-01-01T00:00:00.000001+18:00": utc_datetime(1969, 12, 31, 6, 0, 0, 1),
        "2099-12-31T23:59:59-00:00": utc_datetime(2099, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "Not Available",
        "2024",
        "2023-02-29",
        "2024-13-01",
        "2024-5-1",
    ]
    invalid += [
        "1969-12-31",
        "2100-01-01",
        "2024-05-01Z",
        "2024-05-01\n",
        " 2024-05-01",
    ]
    invalid_times = [
        "14:03",
        "24:00:00",
        "23:59:60",
        "14:03:22.",
        "14:03:22.1234567",
        "14:03:22+18:01",
    ]
    invalid += [f"2024-05-01T{time_text}" for time_text in invalid_times]
    assert_function_results(
        spark, parsing.parse_instant, valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    "zone", ["America/Detroit", "America/St_Johns", "Asia/Kathmandu", "UTC"]
)
def test_local_time_around_dst_transitions(spark, zone):
    dst_transitions = [
        utc_datetime(2023, 3, 12),
        utc_datetime(2023, 11, 5),
        utc_datetime(2023, 9, 23, 12),
    ]
    starts = [*dst_transitions, utc_datetime(2024, 1, 1), utc_datetime(1970, 1, 1)]
    instants = [
        start + timedelta(minutes=30 * step, microseconds=offset)
        for start, step, offset in product(starts, range(-8, 20), (0, -1))
    ]
    local_times = {instant: instant.astimezone(ZoneInfo(zone)) for instant in instants}
    assert_function_results(
        spark,
        lambda ts: dates.local_date(ts, zone),
        {ts: dt.date() for ts, dt in local_times.items()},
    )
    assert_function_results(
        spark,
        lambda ts: dates.local_hour(ts, zone),
        {ts: dt.hour for ts, dt in local_times.items()},
    )
    iso_strings = {instant: dt.isoformat() for instant, dt in local_times.items()}
    assert_function_results(
        spark, lambda ts: dates.format_local_iso(ts, zone), iso_strings
    )


def test_one_year_before(spark):
    cases = {
        date(2024, 2, 29): date(2023, 3, 1),
        date(2025, 2, 28): date(2024, 2, 28),
        date(2024, 12, 31): date(2023, 12, 31),
    }
    assert_function_results(spark, dates.one_year_before, cases)


@pytest.mark.usefixtures("either_ansi_mode")
def test_ratios_are_rounded_exactly(spark):
    numerators = [
        "0",
        "0.01",
        "-0.01",
        "1",
        "-1",
        "5",
        "49999999.99",
        "-50000000.00",
        "12345678901.23",
    ]
    denominators = ["0", "2", "-2", "8", "-8", "200", "0.03", "10000000000.00"]
    pairs = list(product(map(Decimal, numerators), map(Decimal, denominators)))
    columns = dict(zip(("top", "bottom"), zip(*pairs)))
    exact_ratios = [
        Fraction(numerator) / Fraction(denominator) if denominator else None
        for numerator, denominator in pairs
    ]
    numerator = F.col("top")
    denominator = F.col("bottom")

    expected_ratios = [
        None if value is None else round_half_away_from_zero(value, 2)
        for value in exact_ratios
    ]
    assert (
        evaluate(spark, money.rounded_ratio(numerator, denominator, 2), **columns)
        == expected_ratios
    )
    expected_percents = [
        None if v is None else math.floor(100 * v + Fraction(1, 2))
        for v in exact_ratios
    ]
    assert (
        evaluate(spark, money.whole_percent(numerator, denominator), **columns)
        == expected_percents
    )


def test_scale_to_cents_is_exact_near_rounding_tie(spark):
    claimed_total = Decimal(2 * 10**12)
    totals = [claimed_total / 2 + Decimal(step).scaleb(-6) for step in (-1, 0, 1)]
    amount = F.lit(Decimal("999999999.01")).cast("decimal(15,6)")
    decimal_type = "decimal(28,6)"
    scaled = money.scale_to_cents(
        amount,
        F.col(VALUE_COLUMN).cast(decimal_type),
        F.lit(claimed_total).cast(decimal_type),
    )
    expected = [
        Decimal(text) for text in ("499999999.50", "499999999.51", "499999999.51")
    ]
    assert evaluate(spark, scaled, value=totals) == expected


def test_payment_networks(spark):
    # The card names and numbers are synthetic.
    cases = {
        None: "Other",
        " \t": "Other",
        "1234": "Other",
        "Zephra - 12 and Gift Certificate/Card": "Gift Card + Zephra",
        "Norvia and Norvia - 2": "Norvia + Norvia",
        " Norvia - ٣٦\t": "Norvia",
        "Pell-Marrow 9": "Pell-Marrow",
        "A - - 1 - 2x": "A -x",
        "b  and \tB and  and É": "B + b + É",
        "A and and B": "A + and B",
        "A and 5": "A and",
        "A AND B\nC": "A AND B\nC",
    }
    assert_function_results(spark, payments.payment_networks, cases)


def test_category_uses_first_matching_rule(spark):
    rules = RuleSet(
        [Rule(9, "Pantry", r"jam\b|bean[s]?\b"), Rule(2, "Pets", r"\bfish\b|pony")]
    )
    cases = {
        None: "Other",
        "JAM": "Pantry",
        "logjam\nsecond line": "Pantry",
        "Jamón": "Other",
        "jam_jar": "Other",
        "jam٣": "Other",
        "beans with a pony": "Pets",
        "beanstalk": "Other",
        "\N{DESERET SMALL LETTER EW}fish": "Other",
        "\N{FISH}fish": "Pets",
        "x" * 20_000 + " fish": "Pets",
    }
    assert_function_results(spark, rules.category, cases)
    assert_function_results(spark, RuleSet([]).category, {"jam": "Other"})


@pytest.mark.parametrize(
    "pattern",
    [
        r"abc|b\b",
        r"\bab[c]?\b|é-a",
        r"a[bc]é|c a",
        r"ab?c",
        r"[a]?bc",
        r"ab|",
        r"(ab|c)é",
        r"a\|b",
    ],
)
def test_rule_matching_agrees_with_python_regex(spark, pattern):
    rng = Random(pattern)
    names = {"".join(rng.choices("abcé -|", k=rng.randrange(7))) for _ in range(3_000)}
    expected = {name: 1 if re.search(pattern, name) else None for name in names}
    assert 1 in expected.values()
    assert_function_results(
        spark, RuleSet([Rule(1, "Any", pattern)]).winning_rule, expected
    )


def test_rejects_oversized_rule_table(spark):
    rules_df = spark.range(categories.DEFAULT_MAX_RULES + 1).selectExpr(
        "id AS rule_no", "'Any' AS category", "'x' AS name_regex"
    )
    with pytest.raises(ValueError, match="at most"):
        RuleSet.from_table(rules_df)


def test_persona_thresholds(spark):
    cases = {
        (20, 100, 40): "The Nocturnal Boomerang Buyer",
        (19, 100, 39): "The Twilight Selective Keeper",
        (9, 100, 15): "The Twilight Selective Keeper",
        (8, 100, 14): "The Daylight No-Regrets Shopper",
        (0, 0, 50): "The Daylight No-Regrets Shopper",
        (0, -100, 50): "The Daylight No-Regrets Shopper",
        (0, -100, -40): "The Daylight Boomerang Buyer",
    }
    assert_function_results(
        spark,
        lambda totals: labels.persona(F.lit(100), totals[0], totals[1], totals[2]),
        cases,
    )


def test_redaction(spark):
    # The order ID and email address are synthetic.
    cases = {
        "see 123-1234567-1234567, or ask a.b@shop.example now": "see [order], or ask [mail] now",
        "2 @ $5": "2 @ $5",
    }
    assert_function_results(spark, privacy.redacted, cases)
