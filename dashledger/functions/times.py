"""UTC date and time expressions, independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    length,
    lit,
    make_timestamp,
    month,
    overlay,
    pmod,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
    year,
)

from dashledger.schedule import as_utc, start_of_day

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return lit(as_utc(timestamp))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, for comparison with SECOND, HOUR and DAY."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounding down even for negative durations."""
    return floor_div(micros_between(start, end), SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def within_days(timestamp_col: str, first_day: date, last_day: date) -> Column:
    """Return whether a timestamp is within an inclusive UTC date range, in a form that allows predicate pushdown."""
    start = start_of_day(first_day)
    end = start_of_day(last_day + timedelta(days=1))
    return (col(timestamp_col) >= timestamp_literal(start)) & (
        col(timestamp_col) < timestamp_literal(end)
    )


def local_time_to_timestamp(day: Column, local_time: time, time_zone: str) -> Column:
    """Build a timestamp from a date and a local time in the given time zone."""
    hour = lit(local_time.hour)
    minute = lit(local_time.minute)
    second = lit(local_time.second)
    return make_timestamp(
        year(day), month(day), F.day(day), hour, minute, second, lit(time_zone)
    )


def next_scheduled_day(timestamp_col: str, local_time: time, time_zone: str) -> Column:
    """Return the local date of the first daily run at or after a timestamp."""
    day = utc_date(from_utc_timestamp(timestamp_col, time_zone))
    return when(
        col(timestamp_col) <= local_time_to_timestamp(day, local_time, time_zone), day
    ).otherwise(date_add(day, 1))


def format_utc_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return substring_index(utc_ntz.cast("string"), ":", 2)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset (UTC by default), returning null for anything else.

    A plain Spark cast would accept ``2025`` and ``12:30:00``, use the session time zone when there is no offset,
    and reject an offset directly after the minutes. The format is therefore validated and normalized first.
    """
    with_seconds = (
        when(substring(text, 17, 1) == ":", text)
        .when(length(text) == 10, concat(text, lit("T00:00:00")))
        .otherwise(overlay(text, lit(":00"), 17, 0))
    )
    has_offset = text.endswith("Z") | (
        (length(text) > 16) & substring(text, -6, 1).isin("+", "-")
    )
    normalized = concat(with_seconds, when(has_offset, "").otherwise("Z"))
    return when(
        text.rlike(rf"^{_DATE_PATTERN}({_TIME_PATTERN}{_OFFSET_PATTERN}?)?\z"),
        normalized.try_cast("timestamp"),
    )
