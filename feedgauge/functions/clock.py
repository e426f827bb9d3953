"""Date, time bucket and date range helpers for the logs' timezone-naive timestamps.

Nothing here casts through ``TIMESTAMP``, so results are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    to_date,
    when,
    window,
)

BUCKET_MINUTES = 15
MINUTES_PER_DAY = 24 * 60
BUCKETS_PER_DAY = MINUTES_PER_DAY // BUCKET_MINUTES
DAYS_PER_WEEK = 7
EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def shifted(self, days: int) -> DateRange:
        return DateRange(self.first + timedelta(days), self.last + timedelta(days))


def timestamp_lit(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. Dates are interpreted as midnight."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        raise ValueError(f"the logs' clock has no time zone, but {value} has one")
    return lit(value.isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def event_day(timestamp: Column | str = "time") -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def relative_day(as_of: Column | date | datetime, offset: int = 0) -> Column:
    """Return the date ``offset`` days after ``as_of``; -1 is the previous day."""
    return date_add(
        event_day(as_of if isinstance(as_of, Column) else timestamp_lit(as_of)), offset
    )


def date_sequence(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive, or null if the range is reversed."""
    return when(start_date <= end_date, sequence(start_date, end_date))


def bucket_start(
    timestamp: Column | str = "time", minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the start of the bucket containing ``timestamp``. Selecting it drops rows with a null timestamp."""
    return window(timestamp, f"{minutes:d} minutes").start


def bucket_end(
    timestamp: Column | str = "time", minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the end of the bucket containing ``timestamp``.

    This is much cheaper per row than adding an interval to the bucket start.
    """
    return window(timestamp, f"{minutes:d} minutes").end


def open_bucket_start(as_of: datetime, minutes: int = BUCKET_MINUTES) -> datetime:
    """Return the start of the bucket that is still open at ``as_of``."""
    return as_of - (as_of - EPOCH) % timedelta(minutes=minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")


def microseconds_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("long")


def buckets_between(
    start: Column, end: Column, minutes: int = BUCKET_MINUTES
) -> Column:
    """Return the number of whole bucket intervals between two timestamps."""
    return floor(seconds_between(start, end) / (60 * minutes))


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC, at second precision. Watermarks accept only ``TIMESTAMP``."""
    return timestamp_seconds(seconds_between(timestamp_lit(EPOCH), timestamp))
