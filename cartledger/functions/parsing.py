"""Strict parsers for the text fields of an export. Invalid values become null.

Spark's casts are too permissive (a bare year casts to a timestamp), so values are validated with
a regex and the cast is only used for conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that exports use for missing values.
NOT_AVAILABLE = "Not Available"

_NUMBER_TYPE = "decimal(16,6)"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"\A *{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})? *\z"
# Zero at six decimals, but with an exponent that the cast would reject or take hours to process.
_ZERO_OR_UNDERFLOW_NUMBER = (
    rf"\A *(?:{_MANTISSA}[eE]-0*[1-9]\d{{3,}}|[+-]?(?:0+\.?0*|\.0+)[eE]\+?\d+) *\z"
)

_DATE = r"(?:19[7-9]\d|20\d\d)-\d\d-\d\d"
_CLOCK = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string so both forms of an empty field compare equal."""
    return F.coalesce(text, F.lit(""))


def is_missing(text: Column) -> Column:
    """Return whether a field is null, empty or ``NOT_AVAILABLE``, as opposed to malformed."""
    return null_to_empty(text).isin("", NOT_AVAILABLE)


def parse_number(text: Column) -> Column:
    """Parse a number below one billion in plain or scientific notation, rounded to six decimals."""
    # Both casts allow nine integer digits; the second handles values that round up to ten digits.
    value = F.coalesce(
        text.try_cast("decimal(15,6)"),
        text.try_cast("decimal(38,29)").cast(_NUMBER_TYPE),
    )
    return F.coalesce(
        F.when(text.rlike(_NUMBER), value),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), F.lit(0).cast(_NUMBER_TYPE)),
    )


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount to six decimals, defaulting to 0 if invalid."""
    return F.coalesce(parse_number(text), F.lit(0).cast(_NUMBER_TYPE))


def parse_quantity(text: Column) -> Column:
    """Parse a quantity, truncating toward zero. Missing, invalid or zero input defaults to 1."""
    return F.coalesce(F.nullif(parse_number(text), F.lit(0)).cast("int"), F.lit(1))


def parse_instant(text: Column) -> Column:
    """Parse an ISO date or timestamp from 1970 to 2099, assuming UTC if it has no offset."""
    with_offset = (
        F.when(text.rlike(rf"\A{_DATE}{_CLOCK}{_OFFSET}\z"), text)
        .when(text.rlike(rf"\A{_DATE}{_CLOCK}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp_ltz")


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expression to block predicate pushdown. Use it as a top-level projection column.

    Spark pushes a filter below a projection by inlining the expression, so a parser would run
    once per reference. A filter cannot be pushed below the generator that produces its column.
    """
    return F.explode(F.array(expr))
