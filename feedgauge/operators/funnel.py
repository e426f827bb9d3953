"""Activation funnel over new users' first days: view, like, send a message and receive a reply.

Each step joins events to the time their user reached the previous step and keeps the earliest that follows. Events
are never sorted or collected per user, and the joins are broadcast or salted, so shared accounts cause no skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from feedgauge.cluster import BROADCAST_ROWS, Spill, can_broadcast, lookup_join
from feedgauge.functions.clock import (
    DAYS_PER_WEEK,
    MINUTES_PER_DAY,
    event_day,
    microseconds_between,
    minutes_interval,
)
from feedgauge.functions.measures import is_like
from feedgauge.operators.events import activity_rows
from feedgauge.operators.filters import filter_attributed
from feedgauge.operators.ranking import exact_quantiles
from feedgauge.operators.sessions import MICROSECONDS_PER_SECOND

STEPS = ("view", "like", "message", "answer")
SPANS = BROADCAST_ROWS


def _conversation_key(user: str, contact: str) -> Column:
    return struct(col(user).alias("user_id"), col(contact).alias("contact")).alias(
        "conversation"
    )


def _prefilter_step_events(
    events: DataFrame, before: DataFrame, key: str, deadline: Column
) -> DataFrame:
    """Return a superset of the events between their key's previous step and deadline, without shuffling them.

    Keys are hashed into ``SPANS`` buckets with one time range each, so more keys widen the ranges, not the broadcast.
    """
    bucket = pmod(xxhash64(key), lit(SPANS))
    time = col("time")
    eligible = before.where(col("reached") < deadline)
    time_ranges = eligible.groupBy(bucket.alias("span")).agg(
        F.min("reached").alias("opens"), F.max(deadline).alias("closes")
    )
    is_in_range = (
        (bucket == col("span")) & (time >= col("opens")) & (time < col("closes"))
    )
    return events.join(broadcast(Spill(time_ranges).rows), is_in_range, "left_semi")


def _steps(feed: DataFrame, messages: DataFrame, days: int) -> list[DataFrame]:
    """Return all users with their ``start``, then one DataFrame per step with its users and ``reached`` times."""
    time, reached = col("time"), col("reached")
    deadline = col("start") + minutes_interval(days * MINUTES_PER_DAY)

    def compute_step(
        events: DataFrame,
        before: Spill,
        key: str,
        condition: Column,
        group_key: Column | str,
    ) -> Spill:
        if not can_broadcast(before.count):
            events = _prefilter_step_events(events, before.rows, key, deadline)
        eligible = lookup_join(
            events, before.rows, before.count, key, spread_by="time"
        ).where(condition & (time < deadline))
        return Spill(
            eligible.groupBy(group_key, "start").agg(F.min(time).alias("reached"))
        )

    def aggregate_by_user(conversations: Spill) -> DataFrame:
        return conversations.rows.groupBy("conversation.user_id", "start").agg(
            F.min(reached).alias("reached")
        )

    first_view = F.min(when(col("views") > 0, time)).alias("reached")
    users = Spill(
        activity_rows(feed, messages)
        .groupBy("user_id")
        .agg(F.min(time).alias("start"), first_view)
    )
    first_likes = compute_step(
        feed.where(is_like()).select("user_id", time),
        users,
        "user_id",
        time >= reached,
        group_key="user_id",
    )

    non_self_messages = messages.where(col("user_id") != col("receiver_id"))
    sent = non_self_messages.select("user_id", "receiver_id", time)
    first_messages = compute_step(
        sent,
        first_likes,
        "user_id",
        time >= reached,
        group_key=_conversation_key("user_id", "receiver_id"),
    )
    received = non_self_messages.select(
        _conversation_key("receiver_id", "user_id"), time
    )
    first_replies = compute_step(
        received,
        first_messages,
        "conversation",
        time > reached,
        group_key="conversation",
    )
    return [
        users.rows,
        users.rows.where(reached < deadline),
        first_likes.rows,
        aggregate_by_user(first_messages),
        aggregate_by_user(first_replies),
    ]


def activation_funnel(
    feed: DataFrame, messages: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Count the ``users`` in each daily cohort who reach each step within ``days``, with their ``median_seconds``.

    A user starts at their first feed row or sent message, and reaches each step at its first occurrence at or after the
    previous step. A message must go to another user, and an answer must come from that receiver strictly later. Every
    cohort has all four rows. Rows with a null user or time are ignored, and duplicates do not affect the result.
    """
    all_users, *steps = _steps(
        filter_attributed(feed), filter_attributed(messages), days
    )
    cohort = event_day("start").alias("cohort_date")
    seconds = (
        microseconds_between(col("start"), col("reached")) / MICROSECONDS_PER_SECOND
    ).alias("value")
    durations = (
        users.select(cohort, lit(step).alias("step"), seconds)
        for step, users in enumerate(steps, start=1)
    )
    keys = ["cohort_date", "step"]
    duration_counts = (
        reduce(DataFrame.union, durations)
        .groupBy(*keys, "value")
        .agg(count("*").alias("frequency"))
    )
    medians = exact_quantiles(
        Spill(duration_counts).rows, keys, {"median_seconds": 0.5}
    )
    return (
        all_users.groupBy(cohort)
        .agg(count("*").alias("cohort_users"))
        .select(
            "cohort_date",
            posexplode(lit(list(STEPS))).alias("step", "step_name"),
            "cohort_users",
        )
        .withColumn("step", col("step") + 1)
        .join(medians.withColumnRenamed("n", "users"), keys, "left")
        .fillna(0, ["users"])
    )
