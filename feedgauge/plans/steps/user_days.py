"""Intermediate steps for building the slice table from the event logs, across all dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import checkpoint, new_scratch_path
from feedgauge.functions.labels import PROFILE_COLUMNS
from feedgauge.operators import engagement, slices
from feedgauge.plans.engagement import user_day_facts, user_message_daily
from feedgauge.plans.inputs import DataFolder
from feedgauge.sources import slice_table


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per user, day and profile."""
    return engagement.user_feed_daily(DataFolder(spark, data_dir).feed())


def user_sent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent messages and distinct receivers per user, day and profile."""
    return engagement.user_sent_daily(DataFolder(spark, data_dir).messages())


def user_received_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages and distinct senders per user and day."""
    return engagement.user_received_daily(DataFolder(spark, data_dir).messages())


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join feed user-days with received message counts, filling missing counts with 0."""
    feed_daily = user_feed_daily(spark, data_dir)
    received_daily = user_received_daily(spark, data_dir)
    return engagement.fill_missing_measures(
        feed_daily.join(received_daily, list(engagement.USER_DAY_KEY), "left")
    )


def drop_unknown_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messenger user-days with an unknown profile, which cannot be assigned to a slice."""
    return engagement.drop_unknown_profiles(user_message_daily(spark, data_dir))


def decode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map gender codes to labels in the feed user-days."""
    return slices.decode_gender(user_feed_daily(spark, data_dir))


def tag_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily totals in the slice table layout, with ``user_id`` as the dimension."""
    return slices.slice_by(user_day_facts(spark, data_dir), "user_id")


def slice_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six measures by day and operating system."""
    return slices.slice_by(
        slices.profile_days(*DataFolder(spark, data_dir).logs()), "os"
    )


def slice_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six measures by day and gender."""
    return slices.slice_by(
        slices.profile_days(*DataFolder(spark, data_dir).logs()), "gender"
    )


def slice_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six measures by day and age."""
    return slices.slice_by(
        slices.profile_days(*DataFolder(spark, data_dir).logs()), "age"
    )


def union_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the slices of the three dimensions."""
    profiles = checkpoint(slices.profile_days(*DataFolder(spark, data_dir).logs()))
    return slices.union_slices(
        *(slices.slice_by(profiles, dimension) for dimension in PROFILE_COLUMNS)
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measures of all slices to 32-bit integers to match the table schema."""
    return slice_table.cast_measures(
        slices.engagement_slices(*DataFolder(spark, data_dir).logs())
    )


def create_slice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a slice table, append the slices for all dates and return its contents."""
    table = slice_table.create_slice_table(spark, new_scratch_path(spark, "slices"))
    table.append(slices.engagement_slices(*DataFolder(spark, data_dir).logs()))
    return table.read()


def write_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored slices to a new table, overwrite every date present in the logs and return its contents."""
    data = DataFolder(spark, data_dir)
    table = slice_table.create_slice_table(spark, new_scratch_path(spark, "slices"))
    table.append(data.stored_slices())
    table.replace_days(slices.engagement_slices(*data.logs()))
    return table.read()
