"""Intermediate steps for reading, filtering and time-bucketing the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedgauge.functions import clock
from feedgauge.operators import filters
from feedgauge.plans.inputs import (
    ALERT_RUN_TIME,
    MAIN_PAIR,
    RUN_DATE,
    TEST_WEEK,
    DataFolder,
)


def scan_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log and validate it against its declared schema."""
    return DataFolder(spark, data_dir).feed()


def scan_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log and validate it against its declared schema."""
    return DataFolder(spark, data_dir).messages()


def filter_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed events to the day before the run date, as read by the daily load."""
    return filters.filter_previous_day(scan_feed_actions(spark, data_dir), RUN_DATE)


def filter_trailing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed events to the lookback window of the daily reports."""
    return filters.filter_trailing_days(scan_feed_actions(spark, data_dir), RUN_DATE)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed events to the test week."""
    return filters.filter_date_range(scan_feed_actions(spark, data_dir), TEST_WEEK)


def filter_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed events to the closed buckets read by the 15-minute alert check."""
    return filters.filter_closed_buckets(
        scan_feed_actions(spark, data_dir), ALERT_RUN_TIME
    )


def filter_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed events to the main arm pair."""
    return filters.filter_arms(scan_feed_actions(spark, data_dir), MAIN_PAIR)


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter messages to those sent from iOS."""
    return filters.filter_segment(scan_message_actions(spark, data_dir), "os", "iOS")


def select_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename message log columns so that ``user_id`` identifies the receiver."""
    column_mapping = {"receiver_id": "user_id", "user_id": "sender_id", "time": "time"}
    return filters.select_renamed(scan_message_actions(spark, data_dir), column_mapping)


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by event date and received date."""
    date_cols = clock.event_day().alias("date"), clock.event_day("received_at").alias(
        "received_date"
    )
    return (
        scan_feed_actions(spark, data_dir)
        .groupBy(*date_cols)
        .agg(count("*").alias("events"))
    )


def bucket_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per 15-minute bucket."""
    buckets = scan_feed_actions(spark, data_dir).groupBy(
        clock.bucket_start().alias("ts")
    )
    return buckets.agg(count("*").alias("events"))


def relative_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by the run date that loads them, which is the day after the event date."""
    run_date = clock.relative_day(col("time"), 1).alias("run_date")
    return (
        scan_feed_actions(spark, data_dir)
        .groupBy(run_date)
        .agg(count("*").alias("events"))
    )
