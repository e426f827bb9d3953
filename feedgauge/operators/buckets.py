"""Aggregate the six alerting metrics into 15-minute buckets.

This is the alerting stage that reads raw events. Distinct user counts shuffle on bucket and user, so a
traffic spike in one bucket does not cause skew. The output has 96 rows per day and series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from feedgauge.functions.clock import BUCKET_MINUTES, buckets_between, minutes_interval
from feedgauge.functions.labels import SLICE_COLUMNS, explode_cases
from feedgauge.functions.measures import ctr, total, totals
from feedgauge.operators.activity import feed_kpis, kpi_counts
from feedgauge.operators.events import (
    activity_rows,
    with_time_bucket,
    aggregate_by_slice,
)

METRICS = ("feed_users", "views", "likes", "ctr", "message_users", "messages")


def _message_counts() -> list[Column]:
    return [
        count_distinct("user_id").alias("message_users"),
        count("*").alias("messages"),
    ]


def feed_buckets(feed: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute exact ``feed_users``, ``views``, ``likes`` and ``ctr`` per bucket."""
    return feed_kpis(with_time_bucket(feed, minutes), ["ts"]).withColumnRenamed(
        "users", "feed_users"
    )


def message_buckets(messages: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute exact counts of distinct senders (``message_users``) and ``messages`` per bucket."""
    return with_time_bucket(messages, minutes).groupBy("ts").agg(*_message_counts())


def join_bucket_metrics(
    feed: DataFrame, messages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return all six metrics for buckets present in both logs, or in either log with ``how="full"``."""
    return feed_buckets(feed).join(message_buckets(messages), "ts", how)


def slice_bucket_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the metrics of ``join_bucket_metrics`` separately by OS, gender and age."""
    feed_metrics = aggregate_by_slice(
        with_time_bucket(feed), ["ts"], *kpi_counts()
    ).withColumnRenamed("users", "feed_users")
    message_metrics = aggregate_by_slice(
        with_time_bucket(messages), ["ts"], *_message_counts()
    )
    return feed_metrics.withColumn("ctr", ctr()).join(
        message_metrics, [*SLICE_COLUMNS, "ts"]
    )


def unpivot_metrics(
    bucket_metrics: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot the metric columns to long format, with one row per ``metric`` and its ``value``."""
    keys = [name for name in bucket_metrics.columns if name not in metrics]
    series = bucket_metrics.unpivot(keys, list(metrics), "metric", "value")
    return series.withColumn("value", col("value").cast("double"))


def metric_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the detectors' input series, excluding buckets that are empty in either log."""
    return unpivot_metrics(join_bucket_metrics(feed, messages))


def order_series(series: DataFrame) -> DataFrame:
    """Sort buckets by timestamp."""
    return series.orderBy("ts")


def latest_point(series: DataFrame, by: Sequence[str] = ("metric",)) -> DataFrame:
    """Return the latest row of each series, which is the only row a live check evaluates."""
    recency_window = Window.partitionBy(*by).orderBy(desc("ts"))
    ranked = series.withColumn("recency", row_number().over(recency_window))
    return ranked.where(col("recency") == 1).drop("recency")


def gap_filled_series(feed: DataFrame, messages: DataFrame, lookback: int) -> DataFrame:
    """Build series with zero-filled counts for empty buckets, for detectors that read ``lookback`` prior buckets.

    After ``lookback`` empty buckets a detector sees only zeros, so more of them cannot trigger an alert or
    affect later results. Filling stops there, which keeps an outlier timestamp decades away cheap to process.
    """
    series = unpivot_metrics(join_bucket_metrics(feed, messages, how="full"))
    buckets_to_next = buckets_between(
        col("ts"), lead("ts").over(Window.partitionBy("metric").orderBy("ts"))
    )
    step = col("step")
    return (
        series.withColumn("gap", coalesce(buckets_to_next - 1, lit(0)))
        .withColumn("step", explode(sequence(lit(0), least("gap", lit(lookback)))))
        .select(
            "metric",
            (col("ts") + minutes_interval(BUCKET_MINUTES) * step).alias("ts"),
            coalesce(
                when(step == 0, col("value")), when(col("metric") != "ctr", 0.0)
            ).alias("value"),
        )
    )


def bucket_gaps(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Find runs of consecutive empty buckets in each log, within the combined time range of both logs.

    ``other_log_rows`` distinguishes a single collector failure from a full outage, where it is 0.
    """
    counts = (
        with_time_bucket(activity_rows(feed, messages))
        .groupBy("ts")
        .agg(*totals(("feed_rows", "messages")))
    )
    log_cases = {
        "feed": {"heard": col("feed_rows") > 0, "other_rows": col("messages")},
        "messages": {"heard": col("messages") > 0, "other_rows": col("feed_rows")},
    }
    has_events = col("heard")
    bucket_end = col("ts") + minutes_interval(BUCKET_MINUTES)
    log_window = Window.partitionBy("log_name").orderBy("ts")
    return (
        counts.select("ts", explode_cases("log_name", log_cases))
        .withColumn("times_heard", count_if(has_events).over(log_window))
        .withColumn("next_ts", coalesce(lead("ts").over(log_window), bucket_end))
        .groupBy("log_name", "times_heard")
        .agg(
            F.min(when(has_events, bucket_end).otherwise(col("ts"))).alias("gap_start"),
            F.max("next_ts").alias("gap_end"),
            total(when(~has_events, col("other_rows"))).alias("other_log_rows"),
        )
        .withColumn("buckets", buckets_between(col("gap_start"), col("gap_end")))
        .where(col("buckets") > 0)
        .select("log_name", "gap_start", "gap_end", "buckets", "other_log_rows")
    )
