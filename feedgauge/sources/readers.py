"""Batch readers with schema validation. A source is a Parquet path or, if it has no slash, a catalog table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.sources import schemas
from feedgauge.sources.folders import Folder
from feedgauge.sources.slice_table import SliceTable
from feedgauge.sources.zones import LOG_FILE, ZONES_FOLDER, ZONES_KEY, file_id


def scan(
    spark: SparkSession,
    source: str,
    expected_schema: StructType,
    zone_map_path: str | None = None,
) -> DataFrame:
    """Read the expected columns of a source, or raise ``SchemaMismatchError`` before reading any rows.

    A date-partitioned log also keeps its partition column for partition pruning. A log with a zone map, in its own
    directory or at ``zone_map_path``, gets a ``log_file`` column so that date filters can skip files.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    schemas.check_schema(df.schema, expected_schema, source)
    if (
        zone_map_path is None
        and "/" in source
        and Folder(spark, f"{source}/{ZONES_FOLDER}").exists()
    ):
        zone_map_path = f"{source}/{ZONES_FOLDER}"
    partition_columns = (
        [df[schemas.LOG_DATE].cast("date")] if schemas.LOG_DATE in df.columns else []
    )
    file_id_columns = (
        [file_id().alias(LOG_FILE, metadata={ZONES_KEY: zone_map_path})]
        if zone_map_path
        else []
    )
    return df.select(*expected_schema.names, *partition_columns, *file_id_columns)


def scan_feed_actions(
    spark: SparkSession, source: str, zone_map_path: str | None = None
) -> DataFrame:
    """Read the feed log: one row per delivery of a view or like event."""
    return scan(spark, source, schemas.FEED_LOG_SCHEMA, zone_map_path)


def scan_message_actions(
    spark: SparkSession, source: str, zone_map_path: str | None = None
) -> DataFrame:
    """Read the message log: one row per delivery of a message event, with the sender's profile."""
    return scan(spark, source, schemas.MESSAGE_LOG_SCHEMA, zone_map_path)


def scan_logs(
    spark: SparkSession, feed_source: str, message_source: str
) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log."""
    return scan_feed_actions(spark, feed_source), scan_message_actions(
        spark, message_source
    )


def scan_slices(spark: SparkSession, source: str) -> DataFrame:
    """Read slices from a versioned ``SliceTable``, a catalog table or plain Parquet, partitioned or not."""
    if "/" in source and (table := SliceTable(spark, source)).version():
        return table.read()
    return scan(spark, source, schemas.SLICES_SCHEMA)


def scan_experiments(spark: SparkSession, source: str) -> DataFrame:
    """Read the experiment registry: one row per planned comparison of two arms."""
    return scan(spark, source, schemas.EXPERIMENTS_SCHEMA)


def scan_job_runs(spark: SparkSession, source: str) -> DataFrame:
    """Read the scheduler's run history: one row per job attempt."""
    return scan(spark, source, schemas.JOB_RUNS_SCHEMA)
