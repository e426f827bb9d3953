"""Bucket metrics cached between polls and recomputed only where the log has changed.

Each cached bucket stores a signature of its source files. Adding, rewriting or deleting a file invalidates only the
buckets it has rows for, however late those rows arrive. Cache entries can therefore go stale, but a stale entry is
never served as current.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, collect_set, count, explode
from pyspark.sql.types import StructType

from feedgauge.cluster import Spill, broadcast_if_small
from feedgauge.functions.clock import bucket_start, timestamp_lit
from feedgauge.sources.readers import scan
from feedgauge.sources.schemas import BIGINT, columns
from feedgauge.sources.snapshots import Snapshot, SnapshotTable
from feedgauge.sources.zones import LOG_FILE, ZoneMap, read_files

VERSION_KEY = ["ts", "signature"]


class BucketMetricsCache:
    """A cache at ``location`` of ``compute_metrics`` applied to the log at ``source``, one row per bucket ``ts``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        log_schema: StructType,
        compute_metrics: Callable[[DataFrame], DataFrame],
        location: str,
    ) -> None:
        self._spark = spark
        self._source = source
        self._declared = log_schema
        self._measure = compute_metrics
        self._zones = ZoneMap(spark, f"{location}/zones")
        schema = columns(
            compute_metrics(scan(spark, source, log_schema)).schema, signature=BIGINT
        )
        self._table = SnapshotTable(spark, f"{location}/buckets", schema)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return metrics for buckets starting in ``[start, end)``. The result matches a full scan of the log."""
        in_range = (col("ts") >= timestamp_lit(start)) & (
            col("ts") < timestamp_lit(end)
        )
        zones = self._zones.refresh(self._source)
        file_buckets = Spill(
            zones.select("file", LOG_FILE, explode("buckets").alias("ts")).where(
                in_range
            )
        )
        signatures = file_buckets.rows.groupBy("ts").agg(
            bit_xor(LOG_FILE).alias("signature")
        )

        def refresh_cache(snapshot: Snapshot) -> Snapshot:
            stale_df = signatures.join(snapshot.read(), VERSION_KEY, "left_anti")
            files, row_count = (
                file_buckets.rows.join(stale_df, "ts")
                .agg(collect_set("file"), count("*"))
                .first()
            )
            if (
                not files
                and snapshot.read().join(signatures, VERSION_KEY, "left_anti").isEmpty()
            ):
                return snapshot
            stale_keys = broadcast_if_small(stale_df, row_count)
            events = read_files(self._spark, files, self._declared).withColumn(
                "ts", bucket_start()
            )
            recomputed_df = self._measure(
                events.join(stale_keys, "ts", "left_semi")
            ).join(stale_keys, "ts")
            valid_df = snapshot.read().join(signatures, VERSION_KEY, "left_semi")
            return snapshot.replace(
                valid_df.unionByName(recomputed_df), snapshot.folders
            )

        buckets = self._table.update(refresh_cache).read()
        file_buckets.discard()
        return buckets.drop("signature")
