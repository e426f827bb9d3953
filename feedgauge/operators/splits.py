"""Traffic split checks: sample ratio mismatch and user crossovers between arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    last,
    sqrt,
)

from feedgauge.cluster import can_broadcast, checkpoint
from feedgauge.functions.clock import event_day
from feedgauge.functions.distributions import normal_p_value
from feedgauge.functions.measures import safe_divide, total
from feedgauge.operators.events import with_time_bucket
from feedgauge.operators.units import (
    SIDES,
    filter_assigned_events,
    experiment_events,
    is_on_side,
)
from feedgauge.operators.welch import SIGNIFICANCE


def with_split_test(arm_sizes: DataFrame) -> DataFrame:
    """Add the ``chi_square`` and ``p_value`` of ``users_control`` and ``users_treatment`` against an even split."""
    control = col("users_control")
    treatment = col("users_treatment")
    with_chi_square = arm_sizes.withColumn(
        "chi_square", safe_divide((control - treatment) ** 2, control + treatment)
    )
    return with_chi_square.withColumn("p_value", normal_p_value(sqrt("chi_square")))


def split_balance_check(
    feed: DataFrame, experiments: DataFrame, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Run a chi-square test of each experiment's arm sizes against an even split, and count users seen in both arms."""
    assignments = (
        experiment_events(feed, experiments)
        .groupBy("experiment_id", "user_id")
        .agg(*(bool_or(is_on_side(side)).alias(side) for side in SIDES))
    )
    arm_sizes = assignments.groupBy("experiment_id").agg(
        *(count_if(side).alias(f"users_{side}") for side in SIDES),
        count_if(col("control") & col("treatment")).alias("users_in_both"),
    )
    all_arm_sizes = (
        experiments.select("experiment_id")
        .join(arm_sizes, "experiment_id", "left")
        .fillna(0)
    )
    return with_split_test(all_arm_sizes).withColumn(
        "mismatch", (col("p_value") <= alpha).eqNullSafe(True)
    )


def arm_crossovers(feed: DataFrame) -> DataFrame:
    """Count daily arm ``switches`` between a user's consecutive events, and the distinct ``users`` who switched.

    To avoid sorting all of a user's events in one task, events are sorted within time buckets. Each bucket is reduced
    to its switch counts and its first and last arm, and a second pass detects switches across buckets.
    """
    events = (
        with_time_bucket(_prefilter_crossover_users(filter_assigned_events(feed)))
        .select("user_id", "ts", "time", "exp_group")
        .distinct()
    )
    bucket_window = Window.partitionBy("user_id", "ts").orderBy("time", "exp_group")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transitions = events.select(
        "user_id",
        "ts",
        lag("exp_group").over(bucket_window).alias("from_arm"),
        col("exp_group").alias("to_arm"),
        last("exp_group").over(full_bucket_window).alias("closing_arm"),
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "ts", asc_nulls_first("from_arm")
    )
    return (
        transitions.where(~col("from_arm").eqNullSafe(col("to_arm")))
        .groupBy(*transitions.columns)
        .agg(count("*").alias("switches"))
        .withColumn(
            "from_arm", coalesce("from_arm", lag("closing_arm").over(user_window))
        )
        .where(col("from_arm") != col("to_arm"))
        .groupBy(event_day("ts").alias("date"), "from_arm", "to_arm")
        .agg(
            total("switches").alias("switches"),
            count_distinct("user_id").alias("users"),
        )
    )


def _prefilter_crossover_users(events: DataFrame) -> DataFrame:
    """Drop single-arm users before the sort, provided the set of crossover users is small enough to broadcast."""
    user_flags = events.groupBy("user_id").agg(
        (F.min("exp_group") < F.max("exp_group")).alias("several")
    )
    crossover_users = checkpoint(user_flags.where("several").select("user_id"))
    if not can_broadcast(crossover_users.count()):
        return events
    return events.join(broadcast(crossover_users), "user_id", "left_semi")
