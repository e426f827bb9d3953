"""Alert messages, chart data and episodes, plus per-sender burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    session_window,
    sort_array,
    when,
)

from feedgauge.functions.clock import BUCKET_MINUTES
from feedgauge.functions.labels import format_metric
from feedgauge.functions.measures import total
from feedgauge.operators.detectors import (
    DEFAULT_DETECTOR_CONFIG,
    IQR,
    SEASONAL,
    DetectorConfig,
    detect_iqr,
    iqr_fences,
    previous_value,
    seasonal_shift,
    smooth_fences,
)
from feedgauge.operators.engagement import to_message_counts

DASHBOARD_URL = "https://dashboards.example.com/alerts"
ALERT_TEMPLATE = (
    "Metric %s at %s\nCurrent value: %s\nDeviation from %s: %s\nDashboard: %s"
)


def alert_messages(
    detections: DataFrame, dashboard_url: str = DASHBOARD_URL
) -> DataFrame:
    """Add a ``message`` column with the alert text, or null where no detector fired."""
    detector = col("detector")
    text = format_string(
        ALERT_TEMPLATE,
        "metric",
        col("ts").cast("string"),
        format_metric(col("value"), "decimal"),
        when(detector == IQR, "the previous value").otherwise("yesterday's value"),
        format_metric(col("deviation"), "percent"),
        lit(dashboard_url),
    )
    return detections.withColumn("message", when(detector.isNotNull(), text))


def alert_chart_series(
    series: DataFrame, config: DetectorConfig = DEFAULT_DETECTOR_CONFIG
) -> DataFrame:
    """Return each metric series with its centred IQR fences and the previous day's values."""
    chart_data = seasonal_shift(smooth_fences(iqr_fences(series, config)), config)
    return chart_data.select(
        "metric", "ts", "value", "low", "up", "shifted_ts", "shifted_value"
    )


def _chart_series_for_detector(
    chart_data: DataFrame,
    alerts: DataFrame,
    detector: str,
    series_columns: dict[str, str],
) -> DataFrame:
    alerting_metrics = chart_data.join(
        alerts.where(col("detector") == detector), "metric", "left_semi"
    )
    aliased_columns = (
        col(column).alias(series) for series, column in series_columns.items()
    )
    wide_df = alerting_metrics.select(
        col("metric").alias("chart"), "ts", *aliased_columns
    )
    return wide_df.unpivot(
        ["chart", "ts"], list(series_columns), "series", "value"
    ).select("chart", "series", "ts", "value")


def alert_band_series(chart_data: DataFrame, alerts: DataFrame) -> DataFrame:
    """Select values and fences from ``alert_chart_series`` output for metrics with an IQR alert."""
    return _chart_series_for_detector(
        chart_data, alerts, IQR, {"actual": "value", "low": "low", "up": "up"}
    )


def alert_overlay_series(chart_data: DataFrame, alerts: DataFrame) -> DataFrame:
    """Select today's and yesterday's values from ``alert_chart_series`` output for metrics with a seasonal alert."""
    return _chart_series_for_detector(
        chart_data, alerts, SEASONAL, {"today": "value", "yesterday": "shifted_value"}
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge alerts in consecutive time buckets into one episode, regardless of metric."""
    episode_window = session_window("ts", f"{BUCKET_MINUTES + 1} minutes")
    episodes = alerts.groupBy(episode_window).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("alerts"),
        count_if(col("detector") == IQR).alias("iqr_alerts"),
        array_join(sort_array(collect_set("metric")), ",").alias("metrics"),
        F.max("deviation").alias("max_deviation"),
    )
    return episodes.drop("session_window")


def sender_bursts(
    messages: DataFrame, config: DetectorConfig = DEFAULT_DETECTOR_CONFIG
) -> DataFrame:
    """Find days when a sender's message count exceeds the upper IQR fence computed from their own active days."""
    sender_key = ["user_id"]
    daily_groups = to_message_counts(messages).groupBy(
        "user_id", col("event_date").alias("ts")
    )
    series = daily_groups.agg(
        total("messages").alias("value"),
        count_distinct("receiver_id").alias("receivers"),
    )
    return (
        detect_iqr(series, config, by=sender_key)
        .withColumn("previous_messages", previous_value(by=sender_key))
        .where((col("is_anomaly") == 1) & (col("value") > col("up")))
        .withColumnsRenamed({"ts": "date", "value": "messages"})
        .select("user_id", "date", "messages", "up", "previous_messages", "receivers")
    )
