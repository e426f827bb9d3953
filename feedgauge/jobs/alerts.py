"""Alerting jobs: check the six metrics every 15 minutes, and send corrections once the logs are complete."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, when

from feedgauge.cluster import checkpoint, checkpoint_summary
from feedgauge.functions.clock import event_day, open_bucket_start
from feedgauge.functions.labels import format_metric
from feedgauge.operators.alerts import (
    DASHBOARD_URL,
    alert_band_series,
    alert_chart_series,
    alert_messages,
    alert_overlay_series,
)
from feedgauge.operators.buckets import (
    feed_buckets,
    latest_point,
    message_buckets,
    metric_series,
    unpivot_metrics,
)
from feedgauge.operators.detectors import (
    ALERT_COLUMNS,
    DEFAULT_DETECTOR_CONFIG,
    DetectorConfig,
    evaluate_detectors,
    filter_alerts,
)
from feedgauge.operators.filters import filter_closed_buckets
from feedgauge.operators.replay import CONFIRMED, reconcile_alerts
from feedgauge.sources.outbox import DEFAULT_CHAT, Outbox, recipient
from feedgauge.sources.readers import scan_job_runs, scan_logs
from feedgauge.sources.schemas import FEED_LOG_SCHEMA, MESSAGE_LOG_SCHEMA
from feedgauge.sources.stored_buckets import BucketMetricsCache

ALERT = "alert"
CORRECTION = "alert_correction"
CORRECTION_TEXT = (
    "Correction for metric %s at %s\nStatus of the alert: %s\nFinal value: %s"
)


def get_recent_metrics(
    spark: SparkSession,
    feed: str,
    messages: str,
    now: datetime,
    state: str | None = None,
) -> DataFrame:
    """Return metrics for the closed buckets since the start of yesterday, using all rows received so far.

    If a ``state`` directory is given, buckets are cached there and only those affected by new or changed files are
    recomputed.
    """
    if state is None:
        return metric_series(
            *(
                filter_closed_buckets(log, now)
                for log in scan_logs(spark, feed, messages)
            )
        )
    time_range = datetime.combine(
        now.date() - timedelta(1), time.min
    ), open_bucket_start(now)
    feed_cache = BucketMetricsCache(
        spark, feed, FEED_LOG_SCHEMA, feed_buckets, f"{state}/feed"
    )
    message_cache = BucketMetricsCache(
        spark, messages, MESSAGE_LOG_SCHEMA, message_buckets, f"{state}/messages"
    )
    return unpivot_metrics(
        feed_cache.between(*time_range).join(message_cache.between(*time_range), "ts")
    )


def check_alerts(
    spark: SparkSession,
    feed: str,
    messages: str,
    outbox: str,
    now: datetime,
    chat: str | None = None,
    dashboard: str = DASHBOARD_URL,
    tuning: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    fallback_chat: str = DEFAULT_CHAT,
    state: str | None = None,
) -> DataFrame:
    """Check each metric's latest closed bucket for anomalies, and write a message and chart data for every alert.

    Outbox runs are keyed by the evaluated bucket rather than the run time, so a retry a few minutes later, or a poll
    that sees the same bucket during an outage, writes no duplicates. Returns one result row per metric.

    Polls that share a ``state`` directory produce the same results without rescanning two days of events each time.
    """
    series = checkpoint_summary(get_recent_metrics(spark, feed, messages, now, state))
    latest_evaluations = latest_point(evaluate_detectors(series, tuning)).select(
        "metric", *ALERT_COLUMNS
    )
    results = checkpoint_summary(alert_messages(latest_evaluations, dashboard))
    alerts = filter_alerts(results)
    if not alerts.isEmpty():
        chart_series = alert_chart_series(series, tuning)
        chart_lines = alert_band_series(chart_series, alerts).unionByName(
            alert_overlay_series(chart_series, alerts)
        )
        sink = Outbox(spark, outbox)
        sink.write_charts(
            ALERT, F.max("ts").over(Window.partitionBy("chart")), chart_lines
        )
        routed_alerts = alerts.withColumn("recipient", recipient(chat, fallback_chat))
        sink.write_texts(ALERT, col("ts"), routed_alerts, subject=col("metric"))
    return results


def correct_alerts(
    spark: SparkSession,
    job_runs: str,
    feed: str,
    messages: str,
    outbox: str,
    fallback_chat: str = DEFAULT_CHAT,
    tuning: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
) -> DataFrame:
    """Reconcile sent alerts against the complete logs, and send a correction for each mismatch.

    Corrections go to the original poll's chat. Outbox runs are keyed by the bucket's date, so retries
    are idempotent. Returns every alert that was sent or should have been sent, with its status.
    """
    alerts = reconcile_alerts(
        scan_job_runs(spark, job_runs), *scan_logs(spark, feed, messages), tuning
    )
    needs_correction = col("status") != CONFIRMED
    final_value = format_metric(col("final_value"), "decimal")
    text = format_string(
        CORRECTION_TEXT, "metric", col("ts").cast("string"), "status", final_value
    )
    delivery_cols = {
        "recipient": recipient(col("chat"), fallback_chat),
        "message": text,
    }
    routed_alerts = alerts.withColumns(
        {name: when(needs_correction, expr) for name, expr in delivery_cols.items()}
    )
    results = checkpoint(routed_alerts.drop("chat"))
    subject = concat_ws(" ", "metric", "status")
    Outbox(spark, outbox).write_texts(
        CORRECTION, event_day("ts"), results.where(needs_correction), subject, col("ts")
    )
    return results
