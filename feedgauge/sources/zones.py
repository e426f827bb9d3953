"""Zone maps: per-file event time statistics that let jobs skip irrelevant log files.

Parquet stores min/max statistics itself, but Spark does not use them for TIMESTAMP_NTZ columns, and would have to open
every file to do so. Each zone describes one version of one file. New or rewritten files have no zone and are always
read, so a stale zone map affects performance but never correctness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from feedgauge.functions.clock import EPOCH, bucket_start, timestamp_lit
from feedgauge.sources.schemas import BIGINT, TIMESTAMP, columns
from feedgauge.sources.snapshots import Snapshot, SnapshotTable
from feedgauge.sources.tables import create_empty_df

# Default zone map location inside a log's directory. The leading underscore hides it from readers of the log.
ZONES_FOLDER = "_zones"

# Column identifying each row's source file. In a scan, its metadata holds the zone map location.
LOG_FILE = "log_file"
ZONES_KEY = "zones"

ZONE_MAP_SCHEMA = columns(
    log_file=BIGINT,
    rows=BIGINT,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    buckets=ArrayType(TIMESTAMP),
)

# After this many appends, the zone map is compacted into one file and entries for deleted files are dropped.
ADDITIONS_PER_REWRITE = 16


def file_id() -> Column:
    """Return a hash identifying the row's source file. It changes if the file is rewritten."""
    return xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )


def list_log_files(spark: SparkSession, source: str) -> DataFrame:
    """List the path (``file``) and ID (``log_file``) of a log's current files without opening them."""
    if "/" not in source:
        raise ValueError(
            f"this job goes by the files of a log, so it needs a path and not the table name {source}"
        )
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    files = listing_df.select(col("path").alias("file"), file_id().alias(LOG_FILE))
    return files.coalesce(spark.sparkContext.defaultParallelism)


def read_files(
    spark: SparkSession, files: list[str], declared: StructType
) -> DataFrame:
    """Read the given Parquet files, tagging each row with its ``log_file`` ID."""
    if not files:
        return create_empty_df(spark, columns(declared, **{LOG_FILE: BIGINT}))
    return (
        spark.read.schema(declared)
        .parquet(*files)
        .select(*declared.names, file_id().alias(LOG_FILE))
    )


def collect_file_paths(files: DataFrame) -> list[str]:
    """Collect the distinct ``file`` paths to the driver, where Spark needs them to plan a read."""
    return files.agg(collect_set("file")).first()[0]


def _compute_zone_stats(events: DataFrame) -> DataFrame:
    bucketed_events = events.withColumn(
        "ts", bucket_start(coalesce("time", timestamp_lit(EPOCH)))
    )
    bucket_stats = bucketed_events.groupBy(LOG_FILE, "ts").agg(
        count("*").alias("rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return bucket_stats.groupBy(LOG_FILE).agg(
        F.sum("rows").alias("rows"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        collect_list(when(isnotnull("first_time"), col("ts")))
        .cast(ZONE_MAP_SCHEMA["buckets"].dataType)
        .alias("buckets"),
    )


class ZoneMap:
    """Per-file log statistics: row count (``rows``), time range (``first_time``, ``last_time``) and ``buckets``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._table = SnapshotTable(spark, location, ZONE_MAP_SCHEMA)

    def refresh(self, source: str) -> DataFrame:
        """Index files that have no zone yet, reading only their ``time`` column, and return every file's zone."""
        files = list_log_files(self._spark, source)

        def add_missing_zones(snapshot: Snapshot) -> Snapshot:
            if not (
                unindexed_paths := collect_file_paths(
                    files.join(snapshot.read(), LOG_FILE, "left_anti")
                )
            ):
                return snapshot
            zone_stats = _compute_zone_stats(
                read_files(self._spark, unindexed_paths, columns(time=TIMESTAMP))
            )
            new_zones = (
                files.join(snapshot.read(), LOG_FILE, "left_anti")
                .join(zone_stats, LOG_FILE, "left")
                .fillna(0, ["rows"])
            )
            if sum(map(len, snapshot.folders.values())) < ADDITIONS_PER_REWRITE:
                return snapshot.append(new_zones)
            return snapshot.replace(
                snapshot.read().join(files, LOG_FILE).unionByName(new_zones)
            )

        # Deduplicate because concurrent refreshes can append the same zones.
        return files.join(
            self._table.update(add_missing_zones).read().dropDuplicates([LOG_FILE]),
            LOG_FILE,
        )

    def files_outside(self, start: Column, end: Column) -> list[int]:
        """Return the IDs of files known to have no events in ``[start, end)``."""
        overlaps = (col("last_time") >= start) & (col("first_time") < end)
        out_of_range_df = (
            self._table.snapshot().read().where(~overlaps.eqNullSafe(True))
        )
        return out_of_range_df.agg(collect_set(LOG_FILE)).first()[0]


def skip_files_outside(events: DataFrame, start: Column, end: Column) -> DataFrame:
    """Prune files with no events in ``[start, end)`` if the log has a zone map. Out-of-range rows may remain.

    Spark applies file metadata filters to the file listing before planning tasks, so pruned files are never opened.
    """
    location = LOG_FILE in events.columns and events.schema[LOG_FILE].metadata.get(
        ZONES_KEY
    )
    if location and (
        skipped_file_ids := ZoneMap(events.sparkSession, location).files_outside(
            start, end
        )
    ):
        return events.where(
            f"NOT ({LOG_FILE} IN ({', '.join(map(str, skipped_file_ids))})) <=> true"
        )
    return events
