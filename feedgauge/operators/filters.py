"""Row filters and column selection. The reference time is always passed in, so past runs are reproducible."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add

from feedgauge.functions.clock import (
    BUCKET_MINUTES,
    DAYS_PER_WEEK,
    DateRange,
    event_day,
    timestamp_lit,
    open_bucket_start,
    relative_day,
)
from feedgauge.sources.schemas import LOG_DATE
from feedgauge.sources.zones import skip_files_outside


def _filter_date_range(
    events: DataFrame, first_date: Column, last_date: Column, end: Column | None = None
) -> DataFrame:
    """Filter ``time`` by a range that supports pushdown, pruning by day partition and zone map where available."""
    if LOG_DATE in events.columns:
        events = events.where(col(LOG_DATE).between(first_date, last_date))
    start = first_date.cast("timestamp_ntz")
    end = date_add(last_date, 1).cast("timestamp_ntz") if end is None else end
    return skip_files_outside(events, start, end).where(
        (col("time") >= start) & (col("time") < end)
    )


def log_day(events: DataFrame) -> Column:
    """Return the event date, using the partition column if the log has one."""
    return col(LOG_DATE) if LOG_DATE in events.columns else event_day()


def filter_date_range(events: DataFrame, period: DateRange | None) -> DataFrame:
    """Keep events within ``period``. If it is ``None``, keep all events, including those with a null ``time``."""
    if period is None:
        return events
    return _filter_date_range(
        events, relative_day(period.first), relative_day(period.last)
    )


def filter_days(events: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep events on the given dates. ``days`` must not be empty."""
    is_requested_day = log_day(events).isin([relative_day(day) for day in days])
    return filter_date_range(events, DateRange(min(days), max(days))).where(
        is_requested_day
    )


def filter_trailing_days(
    events: DataFrame, as_of: date | datetime, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Keep events from the last ``days`` full days before the ``as_of`` date."""
    return _filter_date_range(
        events, relative_day(as_of, -days), relative_day(as_of, -1)
    )


def filter_previous_day(events: DataFrame, as_of: date | datetime) -> DataFrame:
    """Keep events from the day before ``as_of``."""
    return filter_trailing_days(events, as_of, days=1)


def filter_closed_buckets(
    events: DataFrame, as_of: datetime, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Keep events from the start of the previous day until the start of the bucket still open at ``as_of``."""
    return _filter_date_range(
        events,
        relative_day(as_of, -1),
        relative_day(as_of),
        timestamp_lit(open_bucket_start(as_of, minutes)),
    )


def filter_attributed(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id`` and ``time``."""
    return events.where(col("user_id").isNotNull() & col("time").isNotNull())


def filter_arms(df: DataFrame, arms: Iterable[int]) -> DataFrame:
    """Keep rows in the given experiment arms."""
    return df.where(col("exp_group").isin(list(arms)))


def filter_segment(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``; ``None`` matches nulls."""
    return df.where(col(column).eqNullSafe(value))


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``column_mapping`` and rename them."""
    return df.select(*(col(old).alias(new) for old, new in column_mapping.items()))
