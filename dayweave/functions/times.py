"""Calendar arithmetic on dates and ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    lit,
    overlay,
    pmod,
    replace,
    timestamp_diff,
    to_date,
    trunc,
    unix_micros,
    weekday,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` alone would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + unix_micros(timestamp) * lit(MICROSECOND)


def utc_now() -> Column:
    """Return the UTC start time of the current query or micro-batch."""
    return to_utc_ntz(current_timestamp())


def micros_between(start: Column | str, end: Column | str) -> Column:
    return timestamp_diff("MICROSECOND", start, end)


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return floor_div(epoch_micros(timestamp), width // MICROSECOND)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week as a date."""
    return trunc(day, "week")


def day_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return to_date(timestamp).cast("timestamp_ntz")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    return iso_weekday(day) >= 6


def format_iso_utc(timestamp: Column) -> Column:
    """ISO text with six fractional digits, like ``2024-01-05T07:08:09.120000Z``."""
    return overlay(
        lit("0000-00-00T00:00:00.000000Z"),
        replace(timestamp.cast("string"), lit(" "), lit("T")),
        1,
    )


def format_range_label(start: Column, end: Column, separator: str = " to ") -> Column:
    """Format a range's endpoints as a single string; null if either is null."""
    return concat(start.cast("string"), lit(separator), end.cast("string"))
