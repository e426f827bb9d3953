"""Data quality checks for the raw logs: null values, duplicate deliveries and late-arriving events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, length, struct, when
from pyspark.sql.types import StructType

from feedgauge.cluster import range_partition_by_slot
from feedgauge.functions.clock import (
    bucket_start,
    event_day,
    minutes_interval,
    timestamp_lit,
)
from feedgauge.functions.measures import is_like, is_view, total
from feedgauge.operators.events import union_logs
from feedgauge.sources.schemas import (
    FEED_EVENT_SCHEMA,
    INT,
    MESSAGE_EVENT_SCHEMA,
    columns,
)

LATE_AFTER_MINUTES = 15

# Consumers that declare a slice's value as varchar(10) would truncate longer OS names.
OS_WIDTH = 10


def deduplicate_deliveries(log: DataFrame, event_schema: StructType) -> DataFrame:
    """Return one row per event, with its earliest ``received_at`` and its number of ``deliveries``.

    Uses an aggregation instead of a ranking window, so duplicates are combined map-side before the shuffle.
    """
    return log.groupBy(*event_schema.names).agg(
        F.min("received_at").alias("received_at"), count("*").alias("deliveries")
    )


def deduplicate_in_time_order(log: DataFrame, event_schema: StructType) -> DataFrame:
    """Apply ``deduplicate_deliveries`` and return balanced partitions that each span only a few days.

    The result can be written by day without repartitioning. Nearly every event is delivered once, so map-side
    aggregation would save nothing. Rows are range-partitioned by time directly, and only heavily duplicated events are
    pre-aggregated. Rows with a null time go to the earliest range.
    """
    bucketed = log.withColumn(
        "ts", bucket_start(greatest("time", timestamp_lit(datetime.min)))
    )
    partitioned, skewed = range_partition_by_slot(bucketed, "ts", *event_schema.names)
    sort_cols = ["time", *(name for name in event_schema.names if name != "time")]
    skewed_deduped = deduplicate_deliveries(skewed, event_schema).repartitionByRange(
        *sort_cols
    )
    return (
        deduplicate_deliveries(partitioned, columns(event_schema, task=INT))
        .drop("task")
        .union(skewed_deduped)
    )


def audit_log(
    log: DataFrame, event_schema: StructType, is_invalid: Column
) -> DataFrame:
    """Count the rows that fail each data quality check, per received date. A row can fail several checks.

    Two grouping sets share a single scan: one counts rows by day and check results, and the other finds the day each
    event was first delivered. A day's remaining rows are duplicates, reported as ``repeated``.
    """
    event_time = col("time")
    received_at = col("received_at")
    value_checks = {
        "null_user": col("user_id").isNull(),
        "null_time": event_time.isNull(),
        "null_profile": col("os").isNull()
        | col("gender").isNull()
        | col("age").isNull(),
        "invalid": is_invalid,
        "long_os": length("os") > OS_WIDTH,
    }
    time_checks = {
        "late": received_at > event_time + minutes_interval(LATE_AFTER_MINUTES),
        "early": received_at < event_time,
    }
    check_results = struct(
        *(
            condition.alias(name)
            for name, condition in (value_checks | time_checks).items()
        )
    )
    checked = log.select(
        *event_schema.names,
        event_day(received_at).alias("day"),
        check_results.alias("findings"),
    )
    grouped = checked.groupingSets(
        [event_schema.names, ["day", "findings"]], *checked.columns
    ).agg(F.min("day").alias("received_date"), count("*").alias("rows"))

    def count_failures(check_name: str) -> Column:
        return total(when(col("findings")[check_name], col("rows"))).alias(check_name)

    is_event_group = col("findings").isNull()
    total_rows = total(when(~is_event_group, col("rows")))
    return grouped.groupBy("received_date").agg(
        total_rows.alias("total_rows"),
        *map(count_failures, value_checks),
        (total_rows - count_if(is_event_group)).alias("repeated"),
        *map(count_failures, time_checks),
    )


def log_quality_audit(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Run ``audit_log`` on both logs. Rows with an unknown action or a null receiver are ``invalid``."""
    feed_audit = audit_log(feed, FEED_EVENT_SCHEMA, ~(is_view() | is_like()))
    message_audit = audit_log(
        messages, MESSAGE_EVENT_SCHEMA, col("receiver_id").isNull()
    )
    return union_logs(feed_audit, message_audit, "log_name")
