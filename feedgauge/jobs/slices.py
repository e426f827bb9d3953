"""Jobs that load and maintain the slice table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import DateRange
from feedgauge.operators.calendar import distinct_days
from feedgauge.operators.filters import (
    filter_date_range,
    filter_days,
    filter_previous_day,
    log_day,
)
from feedgauge.operators.slices import changed_slices, engagement_slices, repair_slices
from feedgauge.sources.readers import scan_logs, scan_slices
from feedgauge.sources.slice_table import cast_measures, create_slice_table
from feedgauge.sources.snapshots import SnapshotTable


def load_daily_slices(
    spark: SparkSession,
    feed: str,
    messages: str,
    table: str,
    run_date: date,
    name: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Load the slices for the day before the run date, creating the table if it does not exist.

    A new day is appended and an existing day is overwritten, so retries are idempotent. If ``name`` is given,
    the table is also registered in the catalog. Returns the day's rows as read back from the table.
    """
    day = run_date - timedelta(1)
    logs = (
        filter_previous_day(log, run_date) for log in scan_logs(spark, feed, messages)
    )
    target = create_slice_table(spark, table, name)
    target.replace_day(day, engagement_slices(*logs, approximate))
    return target.read([day])


def backfill_slices(
    spark: SparkSession,
    feed: str,
    messages: str,
    table: str,
    days_per_commit: int = 31,
    name: str | None = None,
) -> DataFrame:
    """Backfill the days that are in the logs but missing from the table, and return the added slices.

    Each day is committed atomically, so an interrupted backfill can resume from the days that are still missing.
    """
    logs = scan_logs(spark, feed, messages)
    target = create_slice_table(spark, table, name)
    feed_days, message_days = (
        log.select(log_day(log).alias("event_date")) for log in logs
    )
    source_days = distinct_days(feed_days.unionByName(message_days), "event_date")
    missing_days = sorted(
        set(source_days).difference(
            distinct_days(target.read(source_days), "event_date")
        )
    )
    for start in range(0, len(missing_days), days_per_commit):
        days = missing_days[start : start + days_per_commit]
        target.replace_days(
            engagement_slices(*(filter_days(log, days) for log in logs))
        )
    return target.read(missing_days)


def restate_slices(
    spark: SparkSession,
    feed: str,
    messages: str,
    table: str,
    period: DateRange | None = None,
    name: str | None = None,
) -> DataFrame:
    """Upsert and return the slices that late-arriving events have changed since they were loaded.

    Only days with a changed slice are rewritten. If ``period`` is omitted, all days in the logs are checked.
    """
    logs = [filter_date_range(log, period) for log in scan_logs(spark, feed, messages)]
    target = create_slice_table(spark, table, name)
    restated = checkpoint(
        changed_slices(cast_measures(engagement_slices(*logs)), target.read())
    )
    target.upsert(restated)
    return restated


def repair_slice_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Write a repaired copy of a corrupt slice table to a new location that the other jobs can use instead."""
    if source.rstrip("/") == table.rstrip("/"):
        raise ValueError(
            f"the repaired table needs a location of its own, not {source}"
        )
    repaired = repair_slices(scan_slices(spark, source))
    return (
        SnapshotTable(spark, table, repaired.schema, col("event_date"))
        .snapshot()
        .replace(repaired)
        .read()
    )
