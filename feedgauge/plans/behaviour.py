"""User behaviour queries: sessions, reply times, the activation funnel and profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import new_scratch_path
from feedgauge.jobs.summaries import merge_profile_history
from feedgauge.operators import funnel, sessions
from feedgauge.plans.inputs import INITIAL_LOAD_CUTOFF, DataFolder


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events across both services and count the actions in each session."""
    return sessions.user_sessions(*DataFolder(spark, data_dir).logs())


def message_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reply rates and reply times, to distinguish conversations from one-way traffic."""
    return sessions.message_reply_times(DataFolder(spark, data_dir).messages())


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-week funnel (view, like, message, reply received) and time to each step per daily cohort."""
    return funnel.activation_funnel(*DataFolder(spark, data_dir).logs())


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user profile history with an initial load, then a merge of all later arrivals."""
    log_paths = DataFolder(spark, data_dir).log_paths
    table_path = new_scratch_path(spark, "profiles")
    merge_profile_history(spark, *log_paths, table_path, INITIAL_LOAD_CUTOFF)
    return merge_profile_history(spark, *log_paths, table_path)
