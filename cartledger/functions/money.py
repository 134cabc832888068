"""Exact money arithmetic. Amounts stay decimal; only unrounded ratios become doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Spark never reduces a scale of six, so sums and integer multiples of this type are exact.
_EXACT_DECIMAL = "decimal(38,6)"


def to_cents(amount: Column) -> Column:
    """Round a decimal to two places, with ties away from zero."""
    return amount.cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts and round to cents, returning 0 for empty or all-null input."""
    return to_cents(F.coalesce(F.sum(amount), F.lit(0)))


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or 0 if the denominator is 0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round to ``scale`` decimals, ties away from zero; null if the denominator is 0.

    Spark's decimal division already rounds, and double rounding can give the wrong result near
    a tie. Integer division resolves ties using the exact quotient.
    """
    dividend = numerator.cast(_EXACT_DECIMAL)
    divisor = denominator.cast(_EXACT_DECIMAL)
    units = _integer_divide(
        F.abs(dividend) * (2 * 10**scale) + F.abs(divisor), F.abs(divisor) * 2
    )
    sign = F.when((dividend < 0) != (divisor < 0), -1).otherwise(1)
    return (units * sign * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(18,{scale})"
    )


def round_double_sum(value: Column, scale: int) -> Column:
    """Round a sum of doubles, first rounding off digits that vary with summation order."""
    return value.cast("decimal(28,7)").cast(f"decimal(18,{scale})")


def whole_percent(part: Column, total: Column) -> Column:
    """Return ``part / total`` as an integer percentage, ties rounded up; null if ``total`` is 0."""
    divisor = F.abs(total.cast(_EXACT_DECIMAL))
    dividend = (
        F.when(total < 0, -part).otherwise(part).cast(_EXACT_DECIMAL) * 200 + divisor
    )
    truncated = _integer_divide(dividend, divisor * 2)
    return truncated - (truncated * divisor * 2 > dividend).cast("long")


def scale_to_cents(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Round ``amount * numerator / denominator`` to cents; exact for inputs up to six decimals."""
    amount_micros = (amount * 1_000_000).cast("long")
    return rounded_ratio(amount_micros * numerator, denominator * 1_000_000, 2)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.when(divisor != 0, F.call_function("div", dividend, divisor))
