"""Intermediate steps for building alert bounds, messages and charts from the full event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import checkpoint
from feedgauge.functions import measures
from feedgauge.operators import alerts, buckets, detectors
from feedgauge.plans.alerts import alert_backtest, bucket_metrics, metric_series
from feedgauge.plans.inputs import DataFolder


def feed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed users, views, likes and CTR per time bucket."""
    return buckets.feed_buckets(DataFolder(spark, data_dir).feed())


def message_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count senders and messages per time bucket."""
    return buckets.message_buckets(DataFolder(spark, data_dir).messages())


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the bucket metrics by timestamp."""
    return buckets.order_series(bucket_metrics(spark, data_dir))


def latest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric."""
    return buckets.latest_point(metric_series(spark, data_dir))


def rolling_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling quartiles over the current and four preceding values."""
    return detectors.rolling_quartiles(metric_series(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unsmoothed IQR fences to each data point."""
    return detectors.iqr_fences(metric_series(spark, data_dir))


def smooth_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the IQR fences over a centered window for charting."""
    return detectors.smooth_fences(iqr_fences(spark, data_dir))


def seasonal_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each data point with the latest value in the previous day's window."""
    return detectors.seasonal_shift(metric_series(spark, data_dir))


def seasonal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seasonal band to each data point."""
    return detectors.seasonal_band(metric_series(spark, data_dir))


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous value as the baseline reported by IQR alerts."""
    return metric_series(spark, data_dir).withColumn(
        "baseline", detectors.previous_value()
    )


def same_time_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the value at the same time on the previous day as the baseline reported by seasonal alerts."""
    return metric_series(spark, data_dir).withColumn(
        "baseline", detectors.same_time_yesterday()
    )


def relative_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's relative deviation from the previous value."""
    return previous_value(spark, data_dir).withColumn(
        "deviation", measures.relative_deviation("value", "baseline")
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the message text to each backtested alert."""
    return alerts.alert_messages(alert_backtest(spark, data_dir))


def alert_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the value and fence series for metrics with at least one IQR alert."""
    series = checkpoint(metric_series(spark, data_dir))
    return alerts.alert_band_series(
        alerts.alert_chart_series(series), detectors.alert_cascade(series)
    )


def alert_overlay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-day and previous-day series for metrics with at least one seasonal alert."""
    series = checkpoint(metric_series(spark, data_dir))
    return alerts.alert_overlay_series(
        alerts.alert_chart_series(series), detectors.alert_cascade(series)
    )
