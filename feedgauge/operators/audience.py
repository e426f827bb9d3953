"""Daily audience metrics by service: active users, segment transitions and retention.

A user is active if they have a feed event or send a message; receiving a message does not count. Per-user
windows run on one row per active day, so partition size is bounded by the date range, not by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    first,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import DAYS_PER_WEEK, date_sequence, event_day
from feedgauge.functions.labels import service_label
from feedgauge.functions.measures import safe_divide, total
from feedgauge.operators.calendar import date_spine, first_day, last_day
from feedgauge.operators.filters import filter_attributed

SERVICES = ("feed", "messages", "any")
INACTIVE = "none"


def visits(events: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``date`` from events where both are non-null."""
    return filter_attributed(events).select("user_id", event_day().alias("date"))


def active_user_days(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``date`` pairs in an event log."""
    return visits(events).distinct()


def join_service_presence(feed_days: DataFrame, message_days: DataFrame) -> DataFrame:
    """Return one row per user and date in either input, with ``in_feed`` and ``in_messages`` flags.

    The full outer join is implemented as a union and one aggregation, so the inputs may contain duplicates.
    """
    from_feed = col("from_feed")
    return (
        feed_days.withColumn("from_feed", lit(True))
        .unionByName(message_days.withColumn("from_feed", lit(False)))
        .groupBy("user_id", "date")
        .agg(
            bool_or(from_feed).alias("in_feed"),
            bool_or(~from_feed).alias("in_messages"),
        )
    )


def user_segments(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each active user-day with its service flags and segment (``app``)."""
    presence = join_service_presence(visits(feed), visits(messages))
    return presence.withColumn("app", service_label(col("in_feed"), col("in_messages")))


def audience_by_service(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily ``users`` in the three disjoint segments ``feed``, ``messages`` and ``both``."""
    return (
        user_segments(feed, messages)
        .groupBy("date", "app")
        .agg(count("*").alias("users"))
    )


def rolling_active_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact daily and rolling seven-day active users per service over the logs' full date range.

    A visit counts its user as weekly active for seven days. Each visit is credited only with the days not
    covered by the user's previous visit, so the distinct count can be computed as a sum.
    """
    date = col("date")
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_credit_start(is_active: Column) -> Column:
        first_uncovered_date = date_add(
            F.max(when(is_active, date)).over(preceding_window), DAYS_PER_WEEK
        )
        return when(is_active, greatest(date, first_uncovered_date))

    active_flags = dict(zip(SERVICES, (col("in_feed"), col("in_messages"), lit(True))))
    credited = checkpoint(
        user_segments(feed, messages)
        .select(
            "date",
            *(
                get_credit_start(is_active).alias(service)
                for service, is_active in active_flags.items()
            ),
        )
        .unpivot("date", list(SERVICES), "service", "credited_from")
        .where(col("credited_from").isNotNull())
        .groupBy("service", "date", "credited_from")
        .agg(count("*").alias("users"))
    )
    covered_dates = date_sequence(
        col("credited_from"), date_add(date, DAYS_PER_WEEK - 1)
    )
    weekly = credited.select(
        "service", explode(covered_dates).alias("date"), col("users").alias("weekly")
    )
    spine = date_spine(credited).select(
        explode(lit(list(SERVICES))).alias("service"), "date"
    )
    return (
        spine.join(
            credited.unionByName(weekly, allowMissingColumns=True),
            ["service", "date"],
            "left",
        )
        .groupBy("service", "date")
        .agg(total("users").alias("daily_users"), total("weekly").alias("weekly_users"))
        .withColumn("stickiness", safe_divide("daily_users", "weekly_users"))
    )


def audience_transitions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count ``users`` per date by previous-day segment (``from_app``) and current segment (``to_app``)."""
    date, app = col("date"), col("app")
    user_window = Window.partitionBy("user_id").orderBy("date")
    active_previous_day = lag(date).over(user_window) == date_sub(date, 1)
    transitions = user_segments(feed, messages).select(
        date,
        app,
        when(active_previous_day, lag(app).over(user_window))
        .otherwise(INACTIVE)
        .alias("before"),
        lead(date).over(user_window).eqNullSafe(date_add(date, 1)).alias("stays"),
    )
    counts = checkpoint(
        transitions.groupBy(*transitions.columns).agg(count("*").alias("users"))
    )
    to_active = counts.select(
        date, col("before").alias("from_app"), app.alias("to_app"), "users"
    )
    to_inactive = counts.where(~col("stays")).select(
        date_add(date, 1), app, lit(INACTIVE), "users"
    )
    return (
        to_active.union(to_inactive)
        .where((date > first_day(counts)) & (date <= last_day(counts)))
        .groupBy("date", "from_app", "to_app")
        .agg(total("users").alias("users"))
    )


def cohort_retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute daily retention by first-seen date and initial segment, including days with no active users."""
    user_window = Window.partitionBy("user_id").orderBy("date")
    cohort_keys = ["cohort_date", "first_app"]
    active_counts = checkpoint(
        user_segments(feed, messages)
        .withColumns(
            {
                "cohort_date": first("date").over(user_window),
                "first_app": first("app").over(user_window),
            }
        )
        .groupBy(*cohort_keys, "date")
        .agg(count("*").alias("users"))
    )
    spine = (
        active_counts.where(col("date") == col("cohort_date"))
        .withColumn("days", date_sequence(col("cohort_date"), last_day(active_counts)))
        .select(
            *cohort_keys,
            col("users").alias("cohort_users"),
            posexplode("days").alias("day_number", "date"),
        )
    )
    return (
        spine.join(active_counts, [*cohort_keys, "date"], "left")
        .select(
            *cohort_keys,
            "day_number",
            "cohort_users",
            coalesce("users", lit(0)).alias("active_users"),
        )
        .withColumn("retention", safe_divide("active_users", "cohort_users"))
    )
