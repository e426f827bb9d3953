"""SCD Type 2 history of each user's OS, gender and age.

Runs of the same profile are computed per user-day, and only each day's first and last runs are compared across
days. No window partition holds all of a shared account's events, and a late event affects only one day's runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lag,
    lead,
    max_by,
    struct,
)

from feedgauge.cluster import ShuffleStats, estimate_num_partitions
from feedgauge.functions.labels import PROFILE_COLUMNS
from feedgauge.operators.engagement import drop_unknown_profiles
from feedgauge.operators.events import with_date
from feedgauge.operators.filters import filter_attributed


def profile_observations(events: DataFrame) -> DataFrame:
    """Select ``user_id``, ``time``, profile and ``date`` from events that have a user, a time and a known profile."""
    return with_date(
        drop_unknown_profiles(filter_attributed(events)).select(
            "user_id", "time", *PROFILE_COLUMNS
        )
    )


def deduplicate_skewed_observations(
    events: DataFrame, shuffle_stats: ShuffleStats | None = None
) -> DataFrame:
    """Return ``profile_observations``, shuffling and deduplicating only user-days too large for one task.

    Pass ``shuffle_stats`` for the observations by ``user_id`` and ``date`` to skip the scan that detects skew.
    """
    observations = profile_observations(events)
    is_skewed = (
        shuffle_stats or ShuffleStats(observations, "user_id", "date")
    ).is_crowded
    return observations.where(~is_skewed).union(
        observations.where(is_skewed).distinct()
    )


def max_profile_per_timestamp(
    events: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Deduplicate to one row per user and ``time``, keeping its ``date`` and the known profile that sorts highest.

    The output stays sorted within each user-day, so windows over user-days need no further shuffle or sort. Pass
    ``at_most``, an upper bound on the number of events, to skip the count used to size the partitions.
    """
    observations = profile_observations(events)
    day_window = Window.partitionBy("user_id", "date").orderBy(
        "time", *map(desc_nulls_last, PROFILE_COLUMNS)
    )
    num_partitions = estimate_num_partitions(
        observations.sparkSession, observations.count() if at_most is None else at_most
    )
    partitioned = observations.repartition(num_partitions, "user_id", "date")
    return (
        partitioned.withColumn(
            "tied", col("time").eqNullSafe(lag("time").over(day_window))
        )
        .where("NOT tied")
        .drop("tied")
    )


def daily_runs(events: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return each user's profile versions within each ``date``. ``valid_to`` is null for the day's last version."""
    day_window = Window.partitionBy("user_id", "date").orderBy("time")
    profile = struct(*PROFILE_COLUMNS)
    with_previous = max_profile_per_timestamp(events, at_most).withColumn(
        "before", lag(profile).over(day_window)
    )
    return with_previous.where(~profile.eqNullSafe(col("before"))).select(
        "user_id",
        col("time").alias("valid_from"),
        lead("time").over(day_window).alias("valid_to"),
        *PROFILE_COLUMNS,
        col("before").isNull().alias("opens_day"),
        "date",
    )


def profile_versions(runs: DataFrame) -> DataFrame:
    """Merge each user's complete ``daily_runs`` into profile versions. ``valid_to`` is null for the current one."""
    is_boundary_run = col("opens_day") | col("valid_to").isNull()
    profile = struct(*PROFILE_COLUMNS)
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    is_continuation = col("opens_day") & profile.eqNullSafe(
        lag(profile).over(user_window)
    )
    merged_runs = (
        runs.where(is_boundary_run)
        .withColumns(
            {
                "opens": ~is_continuation,
                "valid_to": coalesce("valid_to", lead("valid_from").over(user_window)),
            }
        )
        .withColumn("version", count_if("opens").over(user_window))
        .groupBy("user_id", "version", *PROFILE_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    columns = ("user_id", "valid_from", "valid_to", *PROFILE_COLUMNS)
    return merged_runs.select(*columns).union(
        runs.where(~is_boundary_run).select(*columns)
    )
