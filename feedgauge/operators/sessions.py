"""User sessionization and message reply time metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    floor,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from feedgauge.cluster import ShuffleStats, Spill
from feedgauge.functions.clock import (
    EPOCH,
    MINUTES_PER_DAY,
    microseconds_between,
    minutes_interval,
    timestamp_lit,
)
from feedgauge.functions.labels import service_label
from feedgauge.functions.measures import is_view, safe_divide, total, totals
from feedgauge.operators.events import (
    ACTIVITY_MEASURES,
    ROW_COUNTS,
    activity_rows,
    with_time_bucket,
    with_date,
)
from feedgauge.operators.filters import filter_attributed
from feedgauge.operators.ranking import exact_quantiles

SESSION_GAP_MINUTES = 30
MICROSECONDS_PER_SECOND = 1_000_000
SESSION_KEY = ("user_id", "first_time")

# Copies of each event held by a task: one for the sort and one for each phase of the distinct post count.
COPIES_IN_TASK = 3


def _with_session_start(
    spans: DataFrame, start_col: str, end_col: str, gap_minutes: int
) -> DataFrame:
    """Add the session start as ``first_time`` to each user event or contiguous span of events."""
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    is_same_session = col(start_col) - lag(end_col).over(
        user_window
    ) <= minutes_interval(gap_minutes)
    with_boundaries = spans.withColumn(
        "opens", when(is_same_session, None).otherwise(col(start_col))
    )
    return with_boundaries.withColumn(
        "first_time", F.max("opens").over(user_window)
    ).drop("opens")


def _sessionize_by_event(
    events: DataFrame, num_partitions: int, gap_minutes: int
) -> DataFrame:
    """Sessionize users whose events fit in one task. The window and all aggregations share a single shuffle."""
    sessionized = _with_session_start(
        events.repartition(num_partitions, "user_id"), "time", "time", gap_minutes
    )
    post_count = count_distinct("post_id").alias("posts")
    return sessionized.groupBy(*SESSION_KEY).agg(
        F.max("time").alias("last_time"), *totals(ROW_COUNTS), post_count
    )


def _sessionize_by_slot(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize users with arbitrarily many events.

    Events in the same ``gap_minutes`` time bucket always share a session. They are pre-aggregated, so the per-user
    window processes one row per bucket, and the distinct post count of a long session is spread across tasks.
    """
    aggs = (
        F.min("begins").alias("begins"),
        F.max("last_time").alias("last_time"),
        *totals(ROW_COUNTS),
    )
    spans = with_time_bucket(events, gap_minutes).withColumns(
        {"begins": col("time"), "last_time": col("time")}
    )
    by_post = Spill(spans.groupBy("user_id", "ts", "post_id").agg(*aggs)).rows
    buckets = Spill(
        _with_session_start(
            by_post.groupBy("user_id", "ts").agg(*aggs),
            "begins",
            "last_time",
            gap_minutes,
        )
    ).rows
    views = by_post.where(col("post_id").isNotNull()).select("user_id", "ts", "post_id")
    post_counts = (
        views.join(buckets, ["user_id", "ts"])
        .groupBy(*SESSION_KEY)
        .agg(count_distinct("post_id").alias("posts"))
    )
    sessions = buckets.groupBy(*SESSION_KEY).agg(
        F.max("last_time").alias("last_time"), *totals(ROW_COUNTS)
    )
    return sessions.join(post_counts, list(SESSION_KEY), "left").fillna(0, ["posts"])


def user_sessions(
    feed: DataFrame, messages: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per user session across both services, split on inactivity longer than ``gap_minutes``.

    Most sessions have few events, so aggregating before the shuffle would save little. Only events with skewed user
    keys, such as shared accounts, are pre-aggregated. ``posts`` counts the distinct posts viewed.
    """
    feed = filter_attributed(feed).withColumn(
        "post_id", when(is_view(), col("post_id"))
    )
    messages = filter_attributed(messages).withColumn("post_id", lit(None).cast("long"))
    events = activity_rows(feed, messages).select(
        "user_id", "time", "post_id", *ROW_COUNTS
    )
    stats = ShuffleStats(
        events.withColumn("copies", lit(COPIES_IN_TASK)), "user_id", weight="copies"
    )
    regular_sessions = _sessionize_by_event(
        events.where(~stats.is_crowded), stats.tasks, gap_minutes
    )
    sessions = regular_sessions.unionByName(
        _sessionize_by_slot(events.where(stats.is_crowded), gap_minutes)
    )
    app = service_label(col("feed_rows") > 0, col("messages") > 0).alias("app")
    return sessions.select(*SESSION_KEY, "last_time", app, *ACTIVITY_MEASURES, "posts")


def _reply_delays(messages: DataFrame) -> DataFrame:
    """Return each distinct message's ``date`` and its reply delay in seconds as ``value``.

    The delay is null if there is no reply within 24 hours. The window is partitioned by user pair and date, so each
    day's first message in each direction is also copied to the previous day, only as a candidate reply.
    """
    sender = col("user_id")
    receiver = col("receiver_id")
    sent_at = col("at")
    user_pair = struct(least(sender, receiver), greatest(sender, receiver)).alias(
        "pair"
    )
    epoch_micros = microseconds_between(timestamp_lit(EPOCH), col("time")).alias("at")
    non_self_messages = with_date(messages.where(sender != receiver))
    pair_messages = non_self_messages.select(
        user_pair, (sender < receiver).alias("upward"), "date", epoch_micros
    )
    reply_candidates = pair_messages.groupBy("pair", "upward", date_sub("date", 1)).agg(
        F.min(sent_at), lit(False)
    )
    reply_window = (
        Window.partitionBy("pair", "date")
        .orderBy(-sent_at)
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def get_next_sent_at(direction: Column) -> Column:
        return F.min(when(direction, sent_at)).over(reply_window)

    from_lower_id = col("upward")
    delay = col("wait")
    is_within_day = delay <= MINUTES_PER_DAY * 60 * MICROSECONDS_PER_SECOND
    return (
        pair_messages.distinct()
        .withColumn("counts", lit(True))
        .union(reply_candidates)
        .withColumn(
            "wait",
            when(from_lower_id, get_next_sent_at(~from_lower_id)).otherwise(
                get_next_sent_at(from_lower_id)
            )
            - sent_at,
        )
        .where("counts")
        .select(
            "date",
            when(is_within_day, floor(delay / MICROSECONDS_PER_SECOND)).alias("value"),
        )
    )


def message_reply_times(messages: DataFrame) -> DataFrame:
    """Compute the daily 24-hour reply rate and reply delay percentiles for distinct messages between two users.

    A reply is the earliest strictly later message in the opposite direction. The percentiles are exact.
    """
    delay_counts = Spill(
        _reply_delays(messages)
        .groupBy("date", "value")
        .agg(count("*").alias("frequency"))
    ).rows
    is_answered = col("value").isNotNull()
    daily_counts = delay_counts.groupBy("date").agg(
        total("frequency").alias("messages"),
        total(when(is_answered, col("frequency"))).alias("answered"),
    )
    quantiles = exact_quantiles(
        delay_counts.where(is_answered), ["date"], {"median_wait": 0.5, "p90_wait": 0.9}
    ).drop("n")
    return daily_counts.withColumn(
        "reply_rate", safe_divide("answered", "messages")
    ).join(quantiles, "date", "left")
