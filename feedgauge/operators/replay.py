"""Point-in-time replay of scheduled job runs, using only the rows received by the start of each run.

Joining events to the runs that read them would duplicate every event up to 191 times. Instead, the logs are
aggregated into per-period increments between consecutive runs, and each run reads a running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import (
    BUCKET_MINUTES,
    DAYS_PER_WEEK,
    MINUTES_PER_DAY,
    bucket_end,
    bucket_start,
    date_sequence,
    minutes_interval,
    relative_day,
)
from feedgauge.functions.measures import action_flags, ctr, totals
from feedgauge.operators.activity import FEED_KPIS
from feedgauge.operators.buckets import METRICS, metric_series
from feedgauge.operators.detectors import (
    ALERT_COLUMNS,
    DEFAULT_DETECTOR_CONFIG,
    DetectorConfig,
    evaluate_detectors,
    evaluate_latest_bucket,
    filter_alerts,
)
from feedgauge.operators.events import (
    ROW_COUNTS,
    activity_rows,
    with_time_bucket,
    with_date,
    in_both_logs,
)

CONFIRMED = "confirmed"


def successful_runs(job_runs: DataFrame, job: str) -> DataFrame:
    """Return the successful attempts of the given job."""
    return job_runs.where((col("job") == job) & (col("outcome") == "success"))


def with_next_success(
    attempts: DataFrame, started_at_col: str, run_id_col: str
) -> DataFrame:
    """Add the start time and run ID of the job's first success at or after each attempt, or nulls if there is none."""
    window = Window.partitionBy("job").orderBy(desc("started_at"), desc("run_id"))
    next_success = F.min(
        when(col("outcome") == "success", struct("started_at", "run_id"))
    ).over(window)
    return attempts.withColumns(
        {started_at_col: next_success["started_at"], run_id_col: next_success["run_id"]}
    )


def point_in_time_totals(
    events: DataFrame,
    run_periods: DataFrame,
    period: str,
    period_end: Column,
    counts: Sequence[str],
    audiences: dict[str, str],
) -> DataFrame:
    """Add to each row of ``run_periods`` its period's totals over the events received by its ``started_at``.

    ``period`` names a column shared by ``events`` and ``run_periods``. No run may start before its ``period_end``.
    ``counts`` lists the event columns to sum. ``audiences`` maps the name of each distinct user count to one of
    those columns; a user is counted if they have a positive value in it.
    """
    measures = [*counts, *audiences]
    clamped_events = events.withColumn("at", greatest("received_at", period_end))
    increments = (
        clamped_events.select(period, "at", *counts)
        .unionByName(
            _first_seen_events(clamped_events, period, audiences),
            allowMissingColumns=True,
        )
        .groupBy(period, "at")
        .agg(*totals(measures))
    )
    aligned_increments = (
        _align_to_next_run_start(increments, run_periods)
        .groupBy(period, "at")
        .agg(*totals(measures))
    )
    cumulative_window = Window.partitionBy(period).orderBy("at")
    return (
        run_periods.withColumn("at", col("started_at"))
        .unionByName(aligned_increments, allowMissingColumns=True)
        .select(
            *run_periods.columns,
            *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
        )
        .where(col("started_at").isNotNull())
    )


def _first_seen_events(
    events: DataFrame, period: str, audiences: dict[str, str]
) -> DataFrame:
    """Return an increment of 1 per period, user and audience, timestamped with the user's earliest matching ``at``."""
    first_seen = (
        F.min(when(col(column) > 0, col("at"))).alias(name)
        for name, column in audiences.items()
    )
    return (
        events.where(col("user_id").isNotNull())
        .groupBy(period, "user_id")
        .agg(*first_seen)
        .unpivot(period, list(audiences), "audience", "at")
        .where(col("at").isNotNull())
        .select(
            period,
            "at",
            *((col("audience") == name).cast("long").alias(name) for name in audiences),
        )
    )


def _align_to_next_run_start(increments: DataFrame, runs: DataFrame) -> DataFrame:
    """Round ``at`` up to the next run start or the end of its 15-minute bucket, whichever comes first.

    This leaves every run's totals unchanged and bounds the number of increments per period, regardless of
    how many events arrived late.
    """
    run_starts = runs.groupBy(bucket_start("started_at").alias("slot")).agg(
        collect_set("started_at").alias("starts")
    )
    next_start = array_min(F.filter("starts", lambda start: start >= col("at")))
    bucketed = increments.withColumn("slot", bucket_start("at")).join(
        run_starts, "slot", "left"
    )
    return bucketed.withColumn(
        "at", coalesce(next_start, col("slot") + minutes_interval(BUCKET_MINUTES))
    )


def replay_feed_reports(job_runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the reported KPIs and ``chat`` of the first successful feed report for each scheduled time."""
    attempt = struct("started_at", "run_id", "chat")
    first_runs = (
        successful_runs(job_runs, "feed_report")
        .groupBy("due_at")
        .agg(F.min(attempt).alias("earliest"))
    )
    return point_in_time_reports(first_runs.select("due_at", "earliest.*"), feed)


def point_in_time_reports(attempts: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the feed report KPIs as of each attempt's start, omitting attempts that had no input rows."""
    started_at = col("started_at")
    lookback_dates = date_sequence(
        relative_day(started_at, -DAYS_PER_WEEK), relative_day(started_at, -1)
    )
    snapshots = point_in_time_totals(
        with_date(feed).select("*", lit(1).alias("feed_rows"), *action_flags()),
        attempts.select("due_at", "started_at", "run_id", "chat").withColumn(
            "date", explode(lookback_dates)
        ),
        period="date",
        period_end=bucket_end(minutes=MINUTES_PER_DAY),
        counts=["feed_rows", "views", "likes"],
        audiences={"users": "feed_rows"},
    )
    return (
        snapshots.where(col("feed_rows") > 0)
        .withColumn("newest", F.max("date").over(Window.partitionBy("run_id")))
        .where(col("date") == col("newest"))
        .withColumn("ctr", ctr())
        .select("due_at", "run_id", "chat", "date", *FEED_KPIS)
    )


def replay_alert_polls(
    job_runs: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
) -> DataFrame:
    """Replay each successful poll's alerts. An alert is ``stale`` if an outage left only an older bucket to check."""
    return point_in_time_alerts(
        successful_runs(job_runs, "alerts"), feed, messages, config
    )


def point_in_time_alerts(
    polls: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
) -> DataFrame:
    """Compute the alerts as of each poll attempt's start, regardless of the attempt's outcome."""
    bucket_interval = minutes_interval(BUCKET_MINUTES)
    runs = polls.select(
        "run_id",
        "started_at",
        (bucket_start("started_at") - bucket_interval).alias("last_closed"),
    )
    lookback_start = relative_day(col("started_at"), -1).cast("timestamp_ntz")
    snapshots = point_in_time_totals(
        with_time_bucket(activity_rows(feed, messages)),
        runs.withColumn(
            "ts", explode(sequence(lookback_start, col("last_closed"), bucket_interval))
        ),
        period="ts",
        period_end=bucket_end(),
        counts=ROW_COUNTS,
        audiences={"feed_users": "feed_rows", "message_users": "messages"},
    )
    bucket_metrics = snapshots.where(in_both_logs()).withColumn("ctr", ctr())
    is_stale = (col("ts") != col("last_closed")).alias("stale")
    results = evaluate_latest_bucket(
        bucket_metrics.select("run_id", "ts", is_stale, *METRICS), config, by=["run_id"]
    )
    return filter_alerts(results).select("run_id", "metric", *ALERT_COLUMNS, "stale")


def reconcile_alerts(
    job_runs: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
) -> DataFrame:
    """Reconcile sent alerts with those raised by the complete logs, adding a ``status`` and the first poll's ``chat``.

    A sent alert is ``confirmed`` if the complete logs also raise it, and ``retracted`` otherwise. An unsent alert is
    ``missed`` if a poll ran in the 15 minutes after its bucket, and ``unpolled`` otherwise.
    """
    runs = successful_runs(job_runs, "alerts")
    attempt_cols = ("started_at", "run_id", "chat")
    sent_alerts = checkpoint(
        replay_alert_polls(job_runs, feed, messages, config)
        .join(runs.select(*attempt_cols), "run_id")
        .groupBy("metric", "ts")
        .agg(
            count("*").alias("times_sent"),
            F.min(struct(*attempt_cols, "value")).alias("sender"),
        )
    )
    bucketed_runs = runs.withColumn(
        "ts", bucket_start("started_at") - minutes_interval(BUCKET_MINUTES)
    )
    first_polls = bucketed_runs.groupBy("ts").agg(
        F.min(struct(*attempt_cols)).alias("poll")
    )
    is_sent = col("sender").isNotNull()
    is_anomaly = col("detector").isNotNull()
    status = (
        when(is_sent & is_anomaly, CONFIRMED)
        .when(is_sent, "retracted")
        .when(col("poll").isNotNull(), "missed")
    )

    def get_poll_field(name: str) -> Column:
        return (
            when(is_sent, col("sender")[name]).otherwise(col("poll")[name]).alias(name)
        )

    results = evaluate_detectors(metric_series(feed, messages), config).select(
        "metric", "ts", "detector", "value"
    )
    return (
        results.join(sent_alerts, ["metric", "ts"], "left")
        .where(is_sent | is_anomaly)
        .join(first_polls, "ts", "left")
        .select(
            "metric",
            "ts",
            status.otherwise("unpolled").alias("status"),
            coalesce("times_sent", lit(0)).alias("times_sent"),
            get_poll_field("run_id"),
            col("sender.value").alias("sent_value"),
            col("value").alias("final_value"),
            get_poll_field("chat"),
        )
    )
