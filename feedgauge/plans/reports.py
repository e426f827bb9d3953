"""Queries for the daily reports and related audience metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import new_scratch_path
from feedgauge.jobs import reports as jobs
from feedgauge.operators import activity, audience, reports
from feedgauge.operators.filters import filter_trailing_days
from feedgauge.plans.inputs import REPORT_WEEK, RUN_DATE, DataFolder


def feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily feed report: the latest day's users, views, likes and CTR, plus the message text."""
    outbox_path = new_scratch_path(spark, "outbox")
    return jobs.send_feed_report(
        spark, DataFolder(spark, data_dir).feed_path, outbox_path, RUN_DATE
    )


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report for both services: the latest day's audience and activity, plus the message text."""
    outbox_path = new_scratch_path(spark, "outbox")
    return jobs.send_app_report(
        spark, *DataFolder(spark, data_dir).log_paths, outbox_path, RUN_DATE
    )


def report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every scheduled feed report from the log as of its run time."""
    data = DataFolder(spark, data_dir)
    return jobs.rebuild_report_outbox(
        spark, data.path("job_runs"), data.feed_path, new_scratch_path(spark, "outbox")
    )


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day trend series of both reports as a single chart table."""
    overview = reports.Overview(
        *(
            filter_trailing_days(log, RUN_DATE)
            for log in DataFolder(spark, data_dir).logs()
        )
    )
    return reports.kpi_trend_series(overview.feed_kpis()).unionByName(
        overview.app_trend_series()
    )


def daily_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily active users, views, likes and CTR."""
    return activity.daily_feed_kpis(DataFolder(spark, data_dir).feed())


def profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily users and activity for every combination of OS, gender and age, with subtotals."""
    return activity.profile_cube(*DataFolder(spark, data_dir).logs())


def slice_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slice's feed users and CTR in the report week with the previous week."""
    return activity.slice_period_over_period(
        DataFolder(spark, data_dir).feed(), REPORT_WEEK
    )


def top_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per day and measure, to help detect bots and shared accounts."""
    return activity.top_users_daily(*DataFolder(spark, data_dir).logs())


def audience_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users by service: feed only, messenger only, or both."""
    return audience.audience_by_service(*DataFolder(spark, data_dir).logs())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU, rolling seven-day WAU and stickiness for each service and the whole app."""
    return audience.rolling_active_users(*DataFolder(spark, data_dir).logs())


def audience_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-over-day user transitions between services, including to and from inactivity."""
    return audience.audience_transitions(*DataFolder(spark, data_dir).logs())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for cohorts defined by first-seen date and the services used on that date."""
    return audience.cohort_retention(*DataFolder(spark, data_dir).logs())
