"""Event-time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one timestamp layout an event may carry: millisecond precision, literal Z (UTC).
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def epoch_zero() -> Column:
    """1970-01-01T00:00:00Z, the time given to events whose timestamp cannot be read."""
    return F.timestamp_seconds(F.lit(0))


def try_event_time(text: Column) -> Column:
    """``text`` as an instant when it has exactly the event layout and names a real time, else NULL.

    Once the shape is checked, Spark's own ISO-8601 cast reads it: the
    trailing ``Z`` fixes the zone to UTC whatever the session zone, and
    impossible dates or times (month 13, February 30, hour 24) give NULL.
    """
    return F.when(text.rlike(_EVENT_TIME_SHAPE), text.try_cast("timestamp"))


def event_time_or_zero(text: Column) -> Column:
    """``try_event_time`` with unreadable values mapped to epoch zero."""
    return F.coalesce(try_event_time(text), epoch_zero())


def utc_from_wall_clock(ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as UTC and return the instant (TIMESTAMP)."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts_ntz).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a DOUBLE, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def plus_seconds(ts: Column, seconds: int | Column) -> Column:
    """``ts`` shifted by a number of seconds."""
    if isinstance(seconds, int):
        return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))
    return F.timestamp_micros(F.unix_micros(ts) + seconds * F.lit(1_000_000))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
