"""Intermediate steps for building the daily report messages and charts from the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from feedgauge.cluster import checkpoint, new_scratch_path
from feedgauge.functions import labels, measures
from feedgauge.jobs.reports import FEED_REPORT
from feedgauge.operators import activity, audience, reports
from feedgauge.operators.filters import filter_trailing_days
from feedgauge.plans.inputs import RUN_DATE, DataFolder
from feedgauge.plans.reports import audience_by_service, daily_feed_kpis
from feedgauge.sources.outbox import Outbox, recipient


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct message senders per day."""
    return activity.distinct_users(
        activity.with_date(DataFolder(spark, data_dir).messages()), ["date"]
    )


def count_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per post."""
    return activity.count_actions(DataFolder(spark, data_dir).feed(), ["post_id"])


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR per post. CTR is null for a post that has likes but no views."""
    return count_actions(spark, data_dir).withColumn(
        "ctr", measures.safe_divide("likes", "views")
    )


def daily_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per day."""
    return activity.daily_feed_totals(DataFolder(spark, data_dir).feed())


def daily_message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day."""
    return activity.daily_message_totals(DataFolder(spark, data_dir).messages())


def join_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, like and message counts for dates present in both logs."""
    return activity.join_daily_activity(*DataFolder(spark, data_dir).logs())


def first_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the daily feed and message totals, coalescing the date columns."""
    feed = daily_feed_totals(spark, data_dir)
    messages = daily_message_totals(spark, data_dir)
    joined = feed.join(messages, feed["date"] == messages["date"], "full")
    return joined.select(
        measures.first_non_null(feed["date"], messages["date"]).alias("date"),
        *activity.ACTIVITY_MEASURES,
    )


def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each user was active in the feed."""
    return audience.active_user_days(DataFolder(spark, data_dir).feed())


def join_service_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user-day with an activity flag per service."""
    return audience.join_service_presence(
        *map(audience.visits, DataFolder(spark, data_dir).logs())
    )


def service_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each active user-day with its audience segment."""
    return audience.user_segments(*DataFolder(spark, data_dir).logs()).select(
        "user_id", "date", "app"
    )


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed KPIs for the latest date."""
    return reports.latest_day(daily_feed_kpis(spark, data_dir))


def top_audience_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two audience rows ordered by date and segment, both descending."""
    return reports.top_audience_rows(audience_by_service(spark, data_dir))


def select_report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity totals for the latest date with active users."""
    return reports.latest_activity(*DataFolder(spark, data_dir).logs())


def format_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render daily CTR in every number format used in messages."""
    formatted_cols = (
        labels.format_metric(col("ctr"), style).alias(f"as_{style}")
        for style in labels.NUMBER_FORMATS
    )
    return daily_feed_kpis(spark, data_dir).select("date", *formatted_cols)


def feed_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed report's metrics and message without sending it."""
    feed, _ = _read_report_week_logs(spark, data_dir)
    return reports.feed_report_summary(activity.daily_feed_kpis(feed))


def app_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app report's metrics and message without sending it."""
    week_logs = _read_report_week_logs(spark, data_dir)
    segments = checkpoint(audience.audience_by_service(*week_logs))
    return reports.app_report_summary(
        segments, activity.join_daily_activity(*week_logs)
    )


def kpi_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four KPI trend series for the feed report."""
    feed, _ = _read_report_week_logs(spark, data_dir)
    return reports.kpi_trend_series(activity.daily_feed_kpis(feed))


def audience_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audience segment trend series for the app report."""
    return reports.audience_trend_series(
        audience.audience_by_service(*_read_report_week_logs(spark, data_dir))
    )


def activity_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view, like and message trend series for the app report."""
    return reports.activity_trend_series(
        activity.join_daily_activity(*_read_report_week_logs(spark, data_dir))
    )


def write_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one feed report per log date for the default chat to a new outbox and return its messages."""
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    message_cols = {"recipient": recipient(None), "message": reports.feed_report_text()}
    outbox.write_texts(
        FEED_REPORT,
        date_add("date", 1),
        daily_feed_kpis(spark, data_dir).withColumns(message_cols),
    )
    return outbox.texts.read()


def _read_report_week_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        filter_trailing_days(log, RUN_DATE)
        for log in DataFolder(spark, data_dir).logs()
    ]
