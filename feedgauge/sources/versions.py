"""Tables maintained by incrementally merging newly arrived log rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedgauge.cluster import Spill, checkpoint
from feedgauge.functions.clock import timestamp_lit
from feedgauge.sources.readers import scan
from feedgauge.sources.schemas import STRING, TIMESTAMP, columns
from feedgauge.sources.snapshots import Snapshot, SnapshotTable
from feedgauge.sources.tables import EventTable, create_empty_df
from feedgauge.sources.zones import LOG_FILE, list_log_files, read_files

# A merge rewrites only the buckets containing users from the batch. A large bucket spans multiple files.
NUM_USER_BUCKETS = 32

# Rows received before a file's watermark are already merged. A fully merged file has the watermark ``datetime.max``.
WATERMARKS_SCHEMA = columns(file=STRING, merged_before=TIMESTAMP)


def user_bucket() -> Column:
    """Return the hash bucket of ``user_id``, used as the partition value by ``open_user_bucketed_table``."""
    return pmod(xxhash64("user_id"), lit(NUM_USER_BUCKETS))


def open_user_bucketed_table(
    spark: SparkSession, location: str, schema: StructType
) -> SnapshotTable:
    """Open a snapshot table that is hash-partitioned by ``user_id``."""
    return SnapshotTable(spark, location, schema, user_bucket(), EventTable)


def _group_files_by_watermark(files: DataFrame) -> dict[datetime | None, list[str]]:
    return dict(files.groupBy("merged_before").agg(collect_list("file")).collect())


class _Backlog:
    """Log files that may still contain unmerged rows received before ``end``. Other files are not opened."""

    def __init__(
        self,
        source: str,
        log_schema: StructType,
        watermarks: DataFrame,
        end: datetime | None,
    ) -> None:
        self._spark = watermarks.sparkSession
        self._declared = log_schema
        self._end = end
        files = list_log_files(self._spark, source).join(watermarks, "file", "left")
        self._files = files.where(
            ~(col("merged_before") >= timestamp_lit(end or datetime.max)).eqNullSafe(
                True
            )
        )
        self._by_mark = _group_files_by_watermark(self._files)

    def __bool__(self) -> bool:
        return bool(self._by_mark)

    @cached_property
    def _spans(self) -> DataFrame:
        """Each file's min (``oldest``) and max (``newest``) ``received_at``, computed in one scan of that column."""
        df = read_files(
            self._spark,
            [file for files in self._by_mark.values() for file in files],
            self._declared,
        )
        bounds = df.groupBy(LOG_FILE).agg(
            F.min("received_at").alias("oldest"), F.max("received_at").alias("newest")
        )
        return checkpoint(self._files.join(bounds, LOG_FILE, "left"))

    def rows(self) -> DataFrame:
        """Return the rows to merge, skipping files whose earliest row was received at or after ``end``."""
        pending_files = self._by_mark
        if self._end:
            pending_files = _group_files_by_watermark(
                self._spans.where(
                    ~(col("oldest") >= timestamp_lit(self._end)).eqNullSafe(True)
                )
            )
        received_at = col("received_at")
        df = read_files(self._spark, [], self._declared)
        for watermark, files in pending_files.items():
            group_df = read_files(self._spark, files, self._declared)
            df = df.union(
                group_df.where(received_at >= timestamp_lit(watermark))
                if watermark
                else group_df
            )
        return (
            df.where(received_at < timestamp_lit(self._end)) if self._end else df
        ).drop(LOG_FILE)

    def marks(self) -> DataFrame:
        """Return the per-file watermarks to commit once ``rows`` have been merged."""
        if self._end is None:
            return self._files.select("file", timestamp_lit(datetime.max))
        watermark = when(
            col("newest") >= timestamp_lit(self._end), timestamp_lit(self._end)
        ).otherwise(timestamp_lit(datetime.max))
        return self._spans.select("file", watermark)


class IncrementalMergeTable:
    """A user-bucketed table that tracks merge progress with a watermark per log file.

    Rows and watermarks are committed atomically, so each batch is merged exactly once despite failures, retries or
    concurrent merges. Files may arrive in any order, but must not be modified or moved afterwards.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType) -> None:
        self._spark = spark
        self._table = open_user_bucketed_table(spark, location, schema)

    def merge(
        self,
        log_schemas: dict[str, StructType],
        summarize: Callable[..., DataFrame],
        update: Callable[[DataFrame, Spill, list[int], list[DataFrame]], DataFrame],
        received_before: datetime | None,
    ) -> DataFrame:
        """Merge new log rows, up to the optional ``received_before`` cutoff, and return the updated table.

        ``summarize(*new_log_dfs)`` takes the new rows of each log and returns a batch keyed by user.
        ``update(existing_df, batch, buckets, new_log_dfs)`` then returns the new contents of the affected buckets.
        """
        for source, log_schema in log_schemas.items():
            scan(self._spark, source, log_schema)

        def merge_backlog(snapshot: Snapshot) -> Snapshot:
            watermarks = self._marks(snapshot)
            backlogs = [
                _Backlog(source, log_schema, watermarks, received_before)
                for source, log_schema in log_schemas.items()
            ]
            if not any(backlogs):
                return snapshot
            new_log_dfs = [backlog.rows() for backlog in backlogs]
            batch = Spill(summarize(*new_log_dfs))
            buckets = batch.rows.agg(collect_set(user_bucket())).first()[0]
            watermarks_by_file = reduce(
                DataFrame.union, (backlog.marks() for backlog in backlogs), watermarks
            ).groupBy("file")
            folder = f"marks/{uuid.uuid4().hex}"
            watermarks_by_file.agg(
                F.max("merged_before").alias("merged_before")
            ).write.parquet(f"{self._table.location}/{folder}")
            merged = snapshot.replace(
                update(snapshot.read(buckets), batch, buckets, new_log_dfs),
                buckets,
                note=folder,
            )
            batch.discard()
            return merged

        return self._table.update(merge_backlog).read()

    def _marks(self, snapshot: Snapshot) -> DataFrame:
        if snapshot.note is None:
            return create_empty_df(self._spark, WATERMARKS_SCHEMA)
        return self._spark.read.schema(WATERMARKS_SCHEMA).parquet(
            f"{self._table.location}/{snapshot.note}"
        )
