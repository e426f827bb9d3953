"""Daily aggregates of the six engagement measures, sliced by OS, gender or age.

``users_sent`` and ``users_received`` sum each user's distinct contact count, so they count user pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, regexp_replace, struct, when

from feedgauge.functions.labels import PROFILE_COLUMNS, explode_slices, gender_label
from feedgauge.functions.measures import totals
from feedgauge.operators.engagement import (
    drop_unknown_profiles,
    to_feed_counts,
    to_message_counts,
    sender_days,
)
from feedgauge.sources.schemas import MEASURES, SLICE_KEY


def decode_gender(df: DataFrame) -> DataFrame:
    """Replace the gender code with its label."""
    return df.withColumn("gender", gender_label(col("gender")))


def tag_dimension(daily_totals: DataFrame, dimension: str) -> DataFrame:
    """Convert daily totals for one dimension to the slice table schema."""
    value = col(dimension).cast("string").alias("dimension_value")
    return daily_totals.select(
        "event_date", lit(dimension).alias("dimension"), value, *MEASURES
    )


def slice_by(user_days: DataFrame, dimension: str) -> DataFrame:
    """Aggregate the measures by date and ``dimension``, which may be any column of ``user_days``."""
    daily_totals = user_days.groupBy("event_date", dimension).agg(*totals(MEASURES))
    return tag_dimension(
        decode_gender(daily_totals) if dimension == "gender" else daily_totals,
        dimension,
    )


def union_slices(*slices: DataFrame) -> DataFrame:
    """Union slices by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, slices)


def profile_days(
    feed: DataFrame, messages: DataFrame, approximate: bool = False
) -> DataFrame:
    """Aggregate the six measures by date and known profile, equivalent to summing ``user_day_facts``.

    Views and likes are additive, so the feed, by far the larger log, is never grouped by user: each task
    pre-aggregates its partition to one row per date and profile.
    """
    senders = sender_days(to_message_counts(messages), approximate)
    measures = (
        to_feed_counts(feed)
        .drop("user_id")
        .unionByName(senders, allowMissingColumns=True)
    )
    return (
        drop_unknown_profiles(measures)
        .groupBy("event_date", *PROFILE_COLUMNS)
        .agg(*totals(MEASURES))
    )


def profile_slices(profile_totals: DataFrame) -> DataFrame:
    """Roll up daily per-profile measures into slices for all three profile dimensions."""
    return (
        profile_totals.select("event_date", explode_slices(), *MEASURES)
        .groupBy(*SLICE_KEY)
        .agg(*totals(MEASURES))
    )


def engagement_slices(
    feed: DataFrame, messages: DataFrame, approximate: bool = False
) -> DataFrame:
    """Compute slices for every date in the two logs. Distinct contact counts are estimated if ``approximate``."""
    return profile_slices(profile_days(feed, messages, approximate))


def changed_slices(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the current slices that are missing from ``stored`` (``is_new``) or whose measures have changed."""
    existing = stored.select(
        struct(*SLICE_KEY).alias("stored_key"),
        struct(*MEASURES).alias("stored_measures"),
    )
    joined = current.join(existing, struct(*SLICE_KEY) == col("stored_key"), "left")
    changed = joined.where(~struct(*MEASURES).eqNullSafe(col("stored_measures")))
    return changed.select(
        *SLICE_KEY, *MEASURES, col("stored_key").isNull().alias("is_new")
    ).distinct()


def repair_slices(stored: DataFrame) -> DataFrame:
    """Deduplicate slices from retried appends and normalize ages such as ``25.0`` to ``25``.

    Among the ``copies`` of a slice, the one with the greatest measures is kept, since later loads include more events.
    A day is ``balanced`` if all three dimensions are present and agree on every total; other days need reloading.
    """
    value = col("dimension_value")
    normalized_value = when(
        col("dimension") == "age", regexp_replace(value, r"\.0\z", "")
    ).otherwise(value)
    deduped = (
        stored.withColumn("dimension_value", normalized_value)
        .groupBy(*SLICE_KEY)
        .agg(F.max(struct(*MEASURES)).alias("greatest"), count("*").alias("copies"))
        .select(*SLICE_KEY, "greatest.*", "copies")
    )
    date_window = Window.partitionBy("event_date")
    by_os, by_gender, by_age = (
        array(
            *(
                F.sum(when(col("dimension") == dimension, col(name))).over(date_window)
                for name in MEASURES
            )
        )
        for dimension in PROFILE_COLUMNS
    )
    return deduped.withColumn(
        "balanced", by_os[0].isNotNull() & (by_os == by_gender) & (by_os == by_age)
    )
