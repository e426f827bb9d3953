"""Approximate queries based on data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import new_scratch_path
from feedgauge.jobs.summaries import store_audience_sketches
from feedgauge.operators import approximate
from feedgauge.operators.units import user_experiment_metrics
from feedgauge.plans.inputs import TEST_WEEK, DataFolder


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily active users, overall and per slice."""
    return approximate.approx_daily_users(DataFolder(spark, data_dir).feed())


def approx_user_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct receivers and senders per user and day."""
    return approximate.approx_user_contacts(DataFolder(spark, data_dir).messages())


def daily_estimate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error that approximate distinct counts introduce into each daily load and feed report metric."""
    return approximate.daily_estimate_audit(*DataFolder(spark, data_dir).logs())


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users from stored daily sketches."""
    table_path = new_scratch_path(spark, "sketches")
    return approximate.rolling_users(
        store_audience_sketches(
            spark, *DataFolder(spark, data_dir).log_paths, table_path
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of daily audiences, within and across the two services."""
    return approximate.audience_overlap(
        approximate.audience_sketches(*DataFolder(spark, data_dir).logs())
    )


def approx_unit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of views, likes and CTR per arm in the test week, to show the tails that means hide."""
    return approximate.unit_quantiles(
        user_experiment_metrics(DataFolder(spark, data_dir).feed(), TEST_WEEK)
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of event arrival delay, for tuning streaming watermarks."""
    return approximate.arrival_delays(*DataFolder(spark, data_dir).logs())
