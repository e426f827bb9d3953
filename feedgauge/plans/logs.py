"""Queries for loading, auditing and summarizing the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from feedgauge.cluster import new_scratch_path
from feedgauge.jobs import logs as jobs
from feedgauge.jobs.summaries import merge_user_totals
from feedgauge.plans.inputs import INITIAL_LOAD_CUTOFF, DataFolder


def feed_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed export and return each line as a typed record or with its quarantine reason."""
    export_path = DataFolder(spark, data_dir).path("feed_export")
    return jobs.load_feed_export(
        spark, export_path, new_scratch_path(spark, "feed-load")
    )


def message_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message export and return each line as a typed record or with its quarantine reason."""
    export_path = DataFolder(spark, data_dir).path("message_export")
    return jobs.load_message_export(
        spark, export_path, new_scratch_path(spark, "message-load")
    )


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, duplicate and late-arriving rows in both logs by arrival date."""
    return jobs.audit_logs(spark, *DataFolder(spark, data_dir).log_paths)


def logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both logs into date partitions that daily jobs can prune and return row counts per day."""
    return jobs.store_logs_by_day(
        spark, *DataFolder(spark, data_dir).log_paths, new_scratch_path(spark, "by-day")
    )


def log_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zone maps and return the row count, time range and bucket count of each non-empty log file."""
    zone_maps = jobs.map_zones(
        spark, *DataFolder(spark, data_dir).log_paths, new_scratch_path(spark, "zones")
    )
    return zone_maps.where(col("rows") > 0).withColumn("buckets", size("buckets"))


def feed_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed log and rewrite it partitioned by event date."""
    return jobs.compact_feed_log(
        spark,
        DataFolder(spark, data_dir).feed_path,
        new_scratch_path(spark, "compacted"),
    )


def user_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per arm and user after an initial load and an incremental merge of all later arrivals."""
    feed_path = DataFolder(spark, data_dir).feed_path
    table_path = new_scratch_path(spark, "totals")
    merge_user_totals(spark, feed_path, table_path, INITIAL_LOAD_CUTOFF)
    return merge_user_totals(spark, feed_path, table_path)
