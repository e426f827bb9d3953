"""Daily activity: users, views, likes and messages, overall and by profile."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from feedgauge.functions.clock import DateRange, timestamp_lit
from feedgauge.functions.labels import PROFILE_COLUMNS, SLICE_COLUMNS
from feedgauge.functions.measures import action_counts, ctr, safe_divide, total, totals
from feedgauge.functions.sketches import distinct_count
from feedgauge.operators.engagement import (
    USER_DAY_KEY,
    USER_PROFILE_DAY_KEY,
    to_feed_counts,
    explode_message_participants,
    to_message_counts,
)
from feedgauge.operators.events import ACTIVITY_MEASURES, with_date, aggregate_by_slice
from feedgauge.operators.filters import filter_date_range

FEED_KPIS = ("users", "views", "likes", "ctr")

# All grouping sets of the profile columns, keyed by their output label.
PROFILE_SUBSETS = {
    ",".join(subset) or "all": subset
    for size in range(len(PROFILE_COLUMNS) + 1)
    for subset in combinations(PROFILE_COLUMNS, size)
}


def distinct_users(
    events: DataFrame, by: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Count distinct ``users`` per group."""
    return events.groupBy(*by).agg(
        distinct_count("user_id", approximate).alias("users")
    )


def count_actions(feed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``views`` and ``likes`` per group."""
    return feed.groupBy(*by).agg(*action_counts())


def kpi_counts(approximate: bool = False) -> list[Column]:
    """Return aggregate expressions for ``users`` (distinct users with any action), ``views`` and ``likes``."""
    return [distinct_count("user_id", approximate).alias("users"), *action_counts()]


def feed_kpis(
    feed: DataFrame, by: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Compute ``users``, ``views``, ``likes`` and ``ctr`` per group."""
    return feed.groupBy(*by).agg(*kpi_counts(approximate)).withColumn("ctr", ctr())


def daily_feed_kpis(feed: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute ``feed_kpis`` per ``date``."""
    return feed_kpis(with_date(feed), ["date"], approximate)


def daily_feed_totals(feed: DataFrame) -> DataFrame:
    """Count ``views`` and ``likes`` per ``date``."""
    return count_actions(with_date(feed), ["date"])


def daily_message_totals(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per ``date``."""
    return with_date(messages).groupBy("date").agg(count("*").alias("messages"))


def join_daily_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return daily ``views``, ``likes`` and ``messages`` for the dates present in both logs."""
    return daily_feed_totals(feed).join(daily_message_totals(messages), "date")


def _is_first_occurrence(columns: Sequence[str]) -> Column:
    """Flag the first of a user-day's distinct profiles for each combination of values in ``columns``.

    Every subset of the three profile columns is a prefix of one of their rotations, so three sorts cover all subsets.
    """
    if len(columns) == len(PROFILE_COLUMNS):
        return lit(True)
    rotations = (
        (*PROFILE_COLUMNS[i:], *PROFILE_COLUMNS[:i])
        for i in range(len(PROFILE_COLUMNS))
    )
    sort_columns = next(
        rotation
        for rotation in rotations
        if set(rotation[: len(columns)]) == set(columns)
    )
    user_day_window = Window.partitionBy(*USER_DAY_KEY).orderBy(*sort_columns)
    return reduce(
        or_,
        (
            ~col(name).eqNullSafe(lag(name).over(user_day_window))
            for name in ("user_id", *columns)
        ),
    )


def profile_cube(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact daily ``users`` and activity for every profile grouping set, identified by ``dimensions``.

    ``cube`` with a distinct count would aggregate each user-day eight times. Instead, a user is counted only on their
    first profile of the day that matches a given combination of values. These counts are additive, so only the totals
    per day and profile are expanded to the eight grouping sets.
    """
    counts = to_feed_counts(feed).unionByName(
        to_message_counts(messages), allowMissingColumns=True
    )
    profiles = counts.groupBy(*USER_PROFILE_DAY_KEY).agg(*totals(ACTIVITY_MEASURES))
    first_occurrence_flags = {
        f"first_{i}": _is_first_occurrence(columns)
        for i, columns in enumerate(PROFILE_SUBSETS.values())
    }
    subset_index = col("subset")

    def null_if_rolled_up(column: str) -> Column:
        subsets_with_column = [
            i for i, columns in enumerate(PROFILE_SUBSETS.values()) if column in columns
        ]
        return when(subset_index.isin(subsets_with_column), col(column))

    group_keys = ("event_date", "subset", *PROFILE_COLUMNS)
    return (
        profiles.withColumns(first_occurrence_flags)
        .groupBy("event_date", *PROFILE_COLUMNS)
        .agg(
            array(*map(count_if, first_occurrence_flags)).alias("firsts"),
            *totals(ACTIVITY_MEASURES),
        )
        .select(
            "event_date",
            *PROFILE_COLUMNS,
            *ACTIVITY_MEASURES,
            posexplode("firsts").alias("subset", "users"),
        )
        .withColumns({column: null_if_rolled_up(column) for column in PROFILE_COLUMNS})
        .groupBy(*group_keys)
        .agg(*totals(("users", *ACTIVITY_MEASURES)))
        .select(
            "event_date",
            lit(list(PROFILE_SUBSETS))[subset_index].alias("dimensions"),
            *PROFILE_COLUMNS,
            "users",
            *ACTIVITY_MEASURES,
        )
    )


def slice_period_over_period(feed: DataFrame, period: DateRange) -> DataFrame:
    """Compare each slice's feed users and CTR in ``period`` with the preceding period of the same length."""
    events = filter_date_range(
        feed, DateRange(period.shifted(-period.days).first, period.last)
    )
    labeled_events = events.withColumn(
        "is_current", col("time") >= timestamp_lit(period.first)
    )
    kpis = aggregate_by_slice(labeled_events, ["is_current"], *kpi_counts()).withColumn(
        "ctr", ctr()
    )

    def get_period_metric(name: str, current: bool) -> Column:
        return when(col("is_current") == current, col(name))

    comparison = kpis.groupBy(*SLICE_COLUMNS).agg(
        total(get_period_metric("users", current=True)).alias("users"),
        total(get_period_metric("users", current=False)).alias("previous_users"),
        F.max(get_period_metric("ctr", current=True)).alias("ctr"),
        F.max(get_period_metric("ctr", current=False)).alias("previous_ctr"),
    )
    return comparison.select(
        *SLICE_COLUMNS,
        "users",
        "previous_users",
        safe_divide("users", "previous_users").alias("users_ratio"),
        "ctr",
        "previous_ctr",
        safe_divide("ctr", "previous_ctr").alias("ctr_ratio"),
    )


def top_users_daily(feed: DataFrame, messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top users per day and measure, with their ``share`` of the total. Ties go to the lower user id.

    Spark keeps only the top rows of each task before shuffling for the ranking window.
    """
    measures = ["views", "likes", "messages_sent", "messages_received"]
    sent_count = col("is_sender").cast("long")
    user_totals = (
        explode_message_participants(messages)
        .withColumns({"messages_sent": sent_count, "messages_received": 1 - sent_count})
        .unionByName(to_feed_counts(feed), allowMissingColumns=True)
        .groupBy("user_id", col("event_date").alias("date"))
        .agg(*totals(measures))
        .unpivot(["user_id", "date"], measures, "measure", "amount")
        .where(col("amount") > 0)
    )
    rank_window = Window.partitionBy("date", "measure").orderBy(
        desc("amount"), "user_id"
    )
    top_users = user_totals.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    # A struct join key is never null, so Spark adds no null filter to either side and both reuse the same shuffle.
    join_key = struct("date", "measure")
    daily_totals = user_totals.groupBy(join_key.alias("group")).agg(
        total("amount").alias("overall")
    )
    shares = top_users.join(daily_totals, join_key == col("group")).withColumn(
        "share", safe_divide("amount", "overall")
    )
    return shares.select("date", "measure", "place", "user_id", "amount", "share")
