"""Convert epoch milliseconds to UTC timestamps and date parts, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# A Spark timestamp is a 64-bit count of microseconds.
_MAX_SECONDS = (2**63 - 1) // 1_000_000 - 1


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def _seconds_to_timestamp(seconds: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(F.abs(seconds) <= _MAX_SECONDS, timestamp_add("SECOND", seconds, epoch))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Convert `ms` to a UTC TIMESTAMP_NTZ, truncated toward zero to seconds; null on overflow."""
    return _seconds_to_timestamp(call_function("div", ms, lit(SECOND_MS)))


def hour_start(ms: Column) -> Column:
    """Return the start of the UTC hour containing `ms`."""
    return _seconds_to_timestamp(floor_div(ms, HOUR_MS) * (HOUR_MS // SECOND_MS))


def utc_hour(ms: Column) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(floor_div(ms, HOUR_MS), lit(24)).cast("int")


def utc_date(ms: Column) -> Column:
    """Return the UTC date, or null on overflow."""
    return date_from_unix_date(floor_div(ms, DAY_MS).try_cast("int"))


def week_start(ms: Column) -> Column:
    """Return the Monday on or before the UTC date."""
    return trunc(utc_date(ms), "week")


def weekday(ts: Column) -> Column:
    """Return the day of week for a date or timestamp, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(ts) - 1


def calendar_parts(ts: Column) -> list[Column]:
    """Extract hour, day, ISO week, month, calendar year and weekday as aliased columns."""
    return [
        hour(ts).alias("hour"),
        dayofmonth(ts).alias("day"),
        weekofyear(ts).alias("week"),
        month(ts).alias("month"),
        year(ts).alias("year"),
        weekday(ts).alias("weekday"),
    ]
