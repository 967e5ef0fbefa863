"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("long")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), MICROS_PER_MILLI)
