"""Alerting queries: the live check, detector backtests and alert analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import new_scratch_path
from feedgauge.functions.labels import SLICE_COLUMNS
from feedgauge.jobs.alerts import check_alerts, correct_alerts
from feedgauge.jobs.delivery import replay_deliveries
from feedgauge.operators import alerts, buckets, detectors, diagnosis
from feedgauge.operators.filters import filter_closed_buckets
from feedgauge.operators.replay import replay_alert_polls
from feedgauge.plans.inputs import ALERT_RUN_TIME, ON_CALL_CHAT, DataFolder


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 15-minute check on each metric's latest closed bucket, adding a message for each alert."""
    outbox_path = new_scratch_path(spark, "outbox")
    return check_alerts(
        spark, *DataFolder(spark, data_dir).log_paths, outbox_path, ALERT_RUN_TIME
    )


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics for every 15-minute bucket that has rows in both logs."""
    return buckets.join_bucket_metrics(*DataFolder(spark, data_dir).logs())


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the bucket metrics into one time series per metric, the detectors' input format."""
    return buckets.metric_series(*DataFolder(spark, data_dir).logs()).select(
        "metric", "ts", "value"
    )


def bucket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: intervals in which a log has no events, which the metric series silently omit."""
    return buckets.bucket_gaps(*DataFolder(spark, data_dir).logs())


def iqr_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bucket with the interquartile range (IQR) detector."""
    return detectors.detect_iqr(metric_series(spark, data_dir))


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bucket against the preceding buckets and the same time on the previous day."""
    return detectors.detect_seasonal(metric_series(spark, data_dir))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert that the cascade of both detectors would have raised."""
    return detectors.alert_cascade(metric_series(spark, data_dir))


def detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert rates for the IQR and plain sigma rules across window sizes and multipliers."""
    return detectors.detector_sweep(metric_series(spark, data_dir))


def alert_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert dashboard series: each metric since yesterday, with centred IQR bounds and prior-day values."""
    recent_logs = (
        filter_closed_buckets(log, ALERT_RUN_TIME)
        for log in DataFolder(spark, data_dir).logs()
    )
    return alerts.alert_chart_series(buckets.metric_series(*recent_logs))


def slice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector cascade on each OS, gender and age slice to catch anomalies hidden in the totals."""
    series = buckets.unpivot_metrics(
        buckets.slice_bucket_metrics(*DataFolder(spark, data_dir).logs())
    )
    return detectors.alert_cascade(series, by=(*SLICE_COLUMNS, "metric"))


def gap_filled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector cascade on gap-filled series, so outages raise alerts and 96 buckets always span one day."""
    series = buckets.gap_filled_series(
        *DataFolder(spark, data_dir).logs(), detectors.DEFAULT_DETECTOR_CONFIG.memory
    )
    return detectors.alert_cascade(series)


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the alerts sent by each past poll, using only the rows that had arrived when it ran."""
    data = DataFolder(spark, data_dir)
    return replay_alert_polls(data.job_runs(), *data.logs())


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sent alerts with those computed from the complete logs, and queue corrections in the outbox."""
    data = DataFolder(spark, data_dir)
    outbox_path = new_scratch_path(spark, "outbox")
    return correct_alerts(
        spark,
        data.path("job_runs"),
        *data.log_paths,
        outbox_path,
        fallback_chat=ON_CALL_CHAT,
    )


def outbox_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed report and alert messages, with the job runs that queued and delivered them."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "delivery")
    return replay_deliveries(
        spark,
        data.path("job_runs"),
        *data.log_paths,
        f"{output_dir}/outbox",
        f"{output_dir}/ledger",
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerts into incidents, so that each incident is investigated only once."""
    return alerts.alert_episodes(alert_backtest(spark, data_dir))


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the OS, gender and age slices that changed most for each alert on a count metric."""
    return diagnosis.alert_drilldown(*DataFolder(spark, data_dir).logs())


def alert_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of profile combinations or accounts that explains each alert."""
    return diagnosis.alert_root_causes(*DataFolder(spark, data_dir).logs())


def sender_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spam bursts: days on which a sender's message count exceeds their own upper IQR bound."""
    return alerts.sender_bursts(DataFolder(spark, data_dir).messages())
