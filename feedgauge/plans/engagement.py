"""Queries for building and maintaining the slice table and its upstream user-day tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedgauge.cluster import new_scratch_path
from feedgauge.functions.clock import event_day
from feedgauge.jobs import slices as jobs
from feedgauge.jobs.user_days import store_user_days
from feedgauge.operators import engagement
from feedgauge.operators.slices import engagement_slices, profile_slices
from feedgauge.plans.inputs import RUN_DATE, DataFolder
from feedgauge.sources.slice_table import SliceTable, create_slice_table

# Each day's data is loaded at 23:00 the following day.
NIGHTLY_LOAD_DELAY = "INTERVAL 47 HOURS"


def daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous day's six engagement measures by OS, gender and age into a new table."""
    table_path = new_scratch_path(spark, "slices")
    return jobs.load_daily_slices(
        spark, *DataFolder(spark, data_dir).log_paths, table_path, RUN_DATE
    )


def slice_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored slices after the daily load overwrites the previous day's stale rows."""
    data = DataFolder(spark, data_dir)
    table_path = _seed_slice_table(data.stored_slices())
    jobs.load_daily_slices(spark, *data.log_paths, table_path, RUN_DATE)
    return SliceTable(spark, table_path).read()


def slice_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all missing days in a copy of the stored slices and return the added rows."""
    data = DataFolder(spark, data_dir)
    return jobs.backfill_slices(
        spark, *data.log_paths, _seed_slice_table(data.stored_slices())
    )


def slice_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert slices changed by late-arriving events into a table of the original nightly loads and return them."""
    data = DataFolder(spark, data_dir)
    loaded_at = event_day().cast("timestamp_ntz") + expr(NIGHTLY_LOAD_DELAY)
    initial_slices = engagement_slices(
        *(log.where(col("received_at") < loaded_at) for log in data.logs())
    )
    return jobs.restate_slices(
        spark, *data.log_paths, _seed_slice_table(initial_slices)
    )


def slice_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize decimal ages and deduplicate retried appends in the stored slices, flagging days to reload."""
    source_path = DataFolder(spark, data_dir).path("stored_slices")
    return jobs.repair_slice_table(
        spark, source_path, new_scratch_path(spark, "repaired")
    )


def user_message_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's daily sent and received messages and contacts, including users who only receive."""
    return engagement.user_message_daily(DataFolder(spark, data_dir).messages())


def user_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six engagement measures per user, day and profile."""
    return engagement.user_day_facts(*DataFolder(spark, data_dir).logs())


def stored_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both services' user-day aggregates to tables bucketed by user and join them without a shuffle."""
    return store_user_days(
        spark,
        *DataFolder(spark, data_dir).log_paths,
        new_scratch_path(spark, "user-days"),
    )


def slices_with_feed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slices for all days, corrected to include messages received by feed-only users."""
    return profile_slices(
        engagement.user_day_facts(
            *DataFolder(spark, data_dir).logs(), keep_feed_receipts=True
        )
    )


def receipt_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily delivered message counts with the received counts in the slice table."""
    return engagement.receipt_loss_audit(*DataFolder(spark, data_dir).logs())


def _seed_slice_table(slices: DataFrame) -> str:
    """Create a slice table seeded with the given rows and return its path."""
    table_path = new_scratch_path(slices.sparkSession, "slices")
    create_slice_table(slices.sparkSession, table_path).append(slices)
    return table_path
