"""Column expressions for local time and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone for the warehouse's local dates and hours, unless a job overrides it.
DEFAULT_ZONE = "America/Detroit"

# Ordered to match Spark's ``weekday``.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def local_date(ts: Column, zone: Column | str) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(ts, zone) / _SECONDS_PER_DAY).cast("int")
    )


def local_hour(ts: Column, zone: Column | str) -> Column:
    """Return the hour of day of a timestamp in ``zone``."""
    return (
        F.pmod(_local_epoch_seconds(ts, zone), F.lit(_SECONDS_PER_DAY))
        / _SECONDS_PER_HOUR
    ).cast("int")


def format_local_iso(ts: Column, zone: Column | str) -> Column:
    """Format a timestamp as ``2024-03-10T03:00:00-04:00``, with microseconds only if nonzero.

    Concatenating two-digit strings is much faster than using Java's formatters.
    """
    local_seconds = _local_epoch_seconds(ts, zone)
    day = local_date(ts, zone)
    second_of_day = F.pmod(local_seconds, F.lit(_SECONDS_PER_DAY))
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    utc_offset = local_seconds - F.unix_seconds(ts)
    return F.concat(
        year_label(day),
        _format_two_digits("-", F.month(day)),
        _format_two_digits("-", F.dayofmonth(day)),
        _format_two_digits("T", second_of_day / _SECONDS_PER_HOUR),
        _format_two_digits(":", second_of_day % _SECONDS_PER_HOUR / 60),
        _format_two_digits(":", second_of_day % 60),
        F.when(micros != 0, F.concat(F.lit("."), _zero_pad(micros, 6))).otherwise(""),
        F.when(utc_offset < 0, "-").otherwise("+"),
        _format_two_digits("", F.abs(utc_offset) / _SECONDS_PER_HOUR),
        _format_two_digits(":", F.abs(utc_offset) % _SECONDS_PER_HOUR / 60),
    )


def year_label(day: Column | str) -> Column:
    """Format a date as ``YYYY``."""
    return _zero_pad(F.year(day), 4)


def month_label(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.concat(year_label(day), F.lit("-"), _zero_pad(F.month(day), 2))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))


def days_spanned(first: Column | str, last: Column | str) -> Column:
    """Return the number of days from ``first`` to ``last``, inclusive."""
    return F.datediff(last, first) + 1


def one_year_before(day: Column) -> Column:
    """Return the same date one year earlier, mapping 29 February to 1 March."""
    is_leap_day = (F.month(day) == 2) & (F.dayofmonth(day) == 29)
    return F.date_add(F.add_months(day, -12), is_leap_day.cast("int"))


def weekday_label(weekday_index: Column) -> Column:
    """Return the abbreviated English weekday name, where 0 is Monday."""
    return F.lit(list(WEEKDAYS))[weekday_index]


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= WEEKDAYS.index("Sat")


def _local_epoch_seconds(ts: Column, zone: Column | str) -> Column:
    """Return epoch seconds shifted to ``zone``; ``hour`` would also apply the session time zone."""
    return F.unix_seconds(F.from_utc_timestamp(ts, zone))


def _format_two_digits(prefix: str, number: Column) -> Column:
    """Format the integer part of a number below 60 as ``prefix`` plus two digits, via lookup."""
    lookup = F.split(
        F.lit(" ".join(f"{prefix}{value:02d}" for value in range(60))), " "
    )
    return lookup[number.cast("int")]


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("int").cast("string"), width, "0")
