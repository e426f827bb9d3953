"""Content for the two daily reports: a text summary of the latest day and time series for the trend charts.

Chart data is in long format, with one ``value`` per ``chart``, ``series`` and ``date``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, format_string, lit, when

from feedgauge.cluster import checkpoint_summary
from feedgauge.functions.labels import format_metric, service_label
from feedgauge.functions.measures import ctr, totals
from feedgauge.operators.activity import FEED_KPIS
from feedgauge.operators.calendar import last_day
from feedgauge.operators.events import (
    ACTIVITY_MEASURES,
    ROW_COUNTS,
    activity_rows,
    with_date,
    in_both_logs,
)

FEED_REPORT_TEMPLATE = (
    "Feed report for %s\nActive users: %s\nViews: %s\nLikes: %s\nCTR: %s"
)
APP_REPORT_TEMPLATE = (
    "App report for %s\nActive users: %s\nViews: %s\nLikes: %s\nMessages: %s"
)


class Overview:
    """Daily metrics for both reports, computed in a single scan of the given feed and message logs."""

    def __init__(self, feed: DataFrame, messages: DataFrame) -> None:
        user_days = (
            with_date(activity_rows(feed, messages))
            .groupBy("user_id", "date")
            .agg(*totals(ROW_COUNTS))
        )
        app = service_label(col("feed_rows") > 0, col("messages") > 0).alias("app")
        segments = user_days.groupBy("date", app).agg(
            count("user_id").alias("users"), *totals(ROW_COUNTS)
        )
        self._segments = checkpoint_summary(segments)

    def audience(self) -> DataFrame:
        """Return daily active users per service segment, equivalent to ``audience_by_service``."""
        return self._segments.where(col("users") > 0).select("date", "app", "users")

    def activity(self) -> DataFrame:
        """Return daily views, likes and messages, equivalent to ``join_daily_activity``."""
        return (
            self._segments.groupBy("date")
            .agg(*totals(ROW_COUNTS))
            .where(in_both_logs())
            .drop("feed_rows")
        )

    def feed_kpis(self) -> DataFrame:
        """Return daily feed KPIs, equivalent to ``daily_feed_kpis``."""
        feed_segments = self._segments.where(col("feed_rows") > 0)
        return (
            feed_segments.groupBy("date")
            .agg(*totals(("users", "views", "likes")))
            .withColumn("ctr", ctr())
        )

    def app_trend_series(self) -> DataFrame:
        """Return the chart data for the app report."""
        return audience_trend_series(self.audience()).unionByName(
            activity_trend_series(self.activity())
        )


def latest_day(daily_metrics: DataFrame) -> DataFrame:
    """Return the row for the latest available date, which is not necessarily yesterday."""
    return daily_metrics.orderBy(desc("date")).limit(1)


def top_audience_rows(audience: DataFrame, limit: int = 2) -> DataFrame:
    """Return the top rows by date and segment name, both descending: normally the two single-service segments."""
    return audience.orderBy(desc("date"), desc("app")).limit(limit)


def select_report_day(daily_metrics: DataFrame, audience: DataFrame) -> DataFrame:
    """Filter the daily metrics to the latest date in ``audience``."""
    return daily_metrics.where(col("date") == last_day(audience))


def latest_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return activity for the latest day with any non-null user ID, in a single scan and without counting users."""
    has_audience = bool_or(col("user_id").isNotNull()).alias("has_audience")
    daily_totals = (
        with_date(activity_rows(feed, messages))
        .groupBy("date")
        .agg(*totals(ROW_COUNTS), has_audience)
    )
    return (
        latest_day(daily_totals.where("has_audience"))
        .where(in_both_logs())
        .select("date", *ACTIVITY_MEASURES)
    )


def feed_report_text() -> Column:
    """Build an expression that formats a row of daily KPIs as the feed report text."""
    formatted_counts = (
        format_metric(col(name), "count") for name in ("users", "views", "likes")
    )
    formatted_ctr = format_metric(col("ctr"), "four_digits")
    return format_string(
        FEED_REPORT_TEMPLATE,
        col("date").cast("string"),
        *formatted_counts,
        formatted_ctr,
    )


def feed_report_summary(kpis: DataFrame) -> DataFrame:
    """Return the latest day's KPIs and the report ``message``, or no rows if ``kpis`` is empty."""
    return latest_day(kpis).withColumn("message", feed_report_text())


def app_report_summary(audience: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the latest day's audience, activity and report ``message``, or no rows if ``audience`` is empty.

    ``users_total`` counts all active users and is the value shown in the message. ``users_reported`` sums
    ``top_audience_rows``, which normally excludes users of both services; it is included for comparison
    with metrics computed that way.
    """
    users_reported = top_audience_rows(audience).select(F.sum("users")).scalar()
    total_audience = latest_day(
        audience.groupBy("date").agg(F.sum("users").alias("users_total"))
    )
    formatted_counts = (
        format_metric(col(name), "count")
        for name in ("users_total", *ACTIVITY_MEASURES)
    )
    return (
        total_audience.join(select_report_day(activity, audience), "date", "left")
        .select(
            "date",
            "users_total",
            users_reported.alias("users_reported"),
            *ACTIVITY_MEASURES,
        )
        .withColumn(
            "message",
            format_string(
                APP_REPORT_TEMPLATE, col("date").cast("string"), *formatted_counts
            ),
        )
    )


def _trend_lines(
    daily_metrics: DataFrame, chart: str, series_cols: Sequence[str]
) -> DataFrame:
    unpivoted = daily_metrics.unpivot("date", list(series_cols), "series", "value")
    return unpivoted.select(
        lit(chart).alias("chart"), "series", "date", col("value").cast("double")
    )


def kpi_trend_series(kpis: DataFrame) -> DataFrame:
    """Return the ``feed`` chart data: users, views, likes and CTR."""
    return _trend_lines(kpis, "feed", FEED_KPIS)


def activity_trend_series(activity: DataFrame) -> DataFrame:
    """Return the ``activity`` chart data: views, likes and messages."""
    return _trend_lines(activity, "activity", ACTIVITY_MEASURES)


def audience_trend_series(audience: DataFrame) -> DataFrame:
    """Return the ``single_service`` and ``both_services`` chart data: users per segment."""
    return audience.select(
        when(col("app") == "both", "both_services")
        .otherwise("single_service")
        .alias("chart"),
        col("app").alias("series"),
        "date",
        col("users").cast("double").alias("value"),
    )
