"""Helpers for the API's timestamp wire format (`YYYY-MM-DDTHH:MM:SSZ`) and date arithmetic.

The wire format is fixed-width, so timestamps sort lexicographically. Filters on raw tables compare the strings
directly, which allows predicate pushdown using Parquet statistics.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_format, timestamp_diff, to_date, trunc, when

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def utc(moment: str | datetime) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def format_wire_datetime(moment: str | datetime) -> str:
    """Convert a datetime or ISO string to wire format, truncating fractional seconds."""
    return utc(moment).isoformat(timespec="seconds").replace("+00:00", "Z")


def to_micros(moment: str | datetime) -> int:
    """Convert a datetime or ISO string to epoch microseconds."""
    return (utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def parse_wire_time(text: Column) -> Column:
    """Parse a wire-format timestamp. Return null unless it is valid and matches the format exactly."""
    return when(text.rlike(_WIRE_TIME_PATTERN), text.try_cast("timestamp"))


def format_wire_time(time: Column | str) -> Column:
    """Convert a timestamp column to wire format."""
    return date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Return elapsed hours, truncated toward zero: 10:59 to 11:01 is 0."""
    return timestamp_diff("HOUR", start, end)


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds, truncated toward zero."""
    return timestamp_diff("SECOND", start, end)


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(time), "week")
