"""Cluster utilities for checkpointing, skew-tolerant joins and session configuration."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    xxhash64,
)

from feedgauge.sources.folders import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Broadcast row limit. Rows hold only a few numeric columns, so this amounts to tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Lower limit for salted_join_with_counts: a job runs several of these joins, and their broadcasts outlive them.
COUNTED_BROADCAST_ROWS = BROADCAST_ROWS // 4

# Maximum number of salt values per key.
NUM_SALTS = 4096

# Keys known to have at most this many rows are not worth salting.
UNSPLIT_ROWS = 256

# Maximum number of keys salted in a lookup join.
MAX_HOT_KEYS = 10_000

# Target rows per task. Sorting or aggregating this many events takes a few hundred megabytes and does not spill.
TASK_ROWS = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    return ScratchFolder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/feedgauge", label
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return _create_scratch_folder(spark, label).location


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage. Use for results that are read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_summary(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of at most a few thousand rows, such as a week of daily metrics.

    The result is coalesced to one partition so that downstream steps need no shuffles.
    """
    return checkpoint(rows).coalesce(1)


class Spill:
    """An intermediate result materialized as Parquet in the checkpoint directory, exposing ``rows`` and ``count``.

    The optimizer gets accurate size statistics from the files, whereas a checkpoint inherits an estimate that
    each subsequent join inflates. The upstream shuffle files are no longer needed, so Spark may clean them up.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = _create_scratch_folder(spark, "spill")
        with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.parquet(self._folder.location)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.location)

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    def discard(self) -> None:
        """Delete the materialized files. Call this once a later result has superseded them."""
        self._folder.remove()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a fan-out. Spark would otherwise run such a small input as a single task."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def can_broadcast(rows: int) -> bool:
    return rows <= BROADCAST_ROWS


def broadcast_if_small(side: DataFrame, rows: int) -> DataFrame:
    """Broadcast a join side if ``rows``, an upper bound on its row count, is within the broadcast limit.

    Otherwise hint a sort-merge join, which can spill to disk and lets adaptive query execution split skewed partitions.
    """
    return broadcast(side) if can_broadcast(rows) else side.hint("merge")


def salt(*spread_by: Column | str) -> Column:
    """Return a salt in ``[0, NUM_SALTS)`` for splitting hot keys. It is deterministic across task retries."""
    return pmod(xxhash64(*spread_by), lit(NUM_SALTS))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and lets ``rows`` events be processed in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


class ShuffleStats:
    """Single-pass size and skew statistics for rows that will be shuffled by ``keys`` without pre-aggregation.

    ``count`` is the total row count and ``tasks`` the number of partitions needed. ``is_crowded`` matches the rows of
    every hot key that would overflow a partition, plus the few other keys with the same ``salt``. Reduce those rows
    before the shuffle. To avoid rescanning rows that are already counted, pass the per-key aggregate and set
    ``weight`` to the name of its count column.
    """

    def __init__(
        self, rows: DataFrame, *keys: Column | str, weight: str | None = None
    ) -> None:
        sizes = dict(
            rows.groupBy(salt(*keys))
            .agg(F.sum(weight) if weight else F.count("*"))
            .collect()
        )
        self.count = count = sum(sizes.values())
        self.tasks = estimate_num_partitions(rows.sparkSession, count)
        self.is_crowded = salt(*keys).isin(
            [
                salt_id
                for salt_id, size in sizes.items()
                if size > TASK_ROWS + count / NUM_SALTS
            ]
        )


def range_partition_by_slot(
    rows: DataFrame, slot: str, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Range-partition rows evenly by ``slot``, a coarse, non-null column such as a 15-minute bucket.

    Rows with equal ``keys`` must have the same slot. They get the same ``task`` id, so grouping by ``task`` and the
    keys needs no further shuffle. Hot-key rows are excluded and returned as the second DataFrame.

    Per-slot row counts replace the sampling pass of ``repartitionByRange``. Only an oversized slot can contain a
    hot key, so if there is none, ``ShuffleStats`` does not scan the input either.
    """
    slot_size = col("_size")
    slot_sizes = rows.groupBy(slot).agg(F.count("*").alias("_size"))
    slot_offsets = Spill(
        slot_sizes.withColumn(
            "_start", F.sum(slot_size).over(Window.orderBy(slot)) - slot_size
        )
    ).rows
    slot_count, row_count = slot_offsets.agg(F.count("*"), F.sum(slot_size)).first()
    joined = rows.join(broadcast_if_small(slot_offsets, slot_count), slot, "left")
    is_hot = ShuffleStats(joined.where(slot_size > TASK_ROWS), *keys).is_crowded
    num_partitions = estimate_num_partitions(rows.sparkSession, row_count or 0)
    position = col("_start") + pmod(xxhash64(*keys), slot_size)
    assigned = joined.where(~is_hot).select(
        *rows.columns, (position / row_count * num_partitions).cast("int").alias("task")
    )
    return assigned.repartitionById(num_partitions, "task"), rows.where(is_hot)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed on ``key``, to ``lookup``, which has few rows per key.

    Rows are salted by ``spread_by``. Lookup rows are replicated only for the salts that occur, so
    rare keys add no overhead. ``rows`` is scanned twice.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def salted_join_with_counts(
    rows: DataFrame, lookup: DataFrame, key: str, count: str, spread_by: Column | str
) -> DataFrame:
    """Run an inner salted join in one pass over ``rows``, using the per-key row counts in ``lookup[count]``.

    A narrow ``lookup`` of up to ``COUNTED_BROADCAST_ROWS`` rows is broadcast, which avoids shuffling ``rows``. Above
    that, only keys with more than ``1 / BROADCAST_ROWS`` of all rows are salted, which bounds the number of hot keys.
    """
    lookup = Spill(lookup).rows
    num_keys, total_rows = lookup.agg(F.count("*"), F.sum(count)).first()
    if num_keys <= COUNTED_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key)
    rows_per_salt = max(UNSPLIT_ROWS, total_rows / BROADCAST_ROWS)
    num_salts = ceil(col(count) / rows_per_salt)
    hot_keys = broadcast(
        lookup.where(num_salts > 1).select(key, num_salts.alias("_groups"))
    )
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), nvl("_groups", lit(1)))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.drop("_groups").join(replicated_lookup, [key, "_salt"]).drop("_salt")


def salt_hot_keys(
    rows: DataFrame, count: int, key: str, spread_by: Column | str
) -> DataFrame:
    """Add a salt column, ``share``, and repartition by ``key`` and ``share`` so windows over both need no shuffle.

    ``count`` is an upper bound on the row count. Keys with more than ``1 / BROADCAST_ROWS`` of all rows are salted by
    ``spread_by`` into groups of about that size, which bounds the number of hot keys. ``share`` is null for unsalted
    keys. ``rows`` is scanned twice.
    """
    num_salts = ceil(F.count("*") / max(UNSPLIT_ROWS, count / BROADCAST_ROWS))
    hot_keys = broadcast(
        rows.groupBy(key).agg(num_salts.alias("share")).where(col("share") > 1)
    )
    salted = rows.join(hot_keys, key, "left").withColumn(
        "share", pmod(xxhash64(spread_by), "share")
    )
    return salted.repartition(key, "share")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    count: int,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` of at most ``count`` rows, broadcasting it if it is small enough.

    Otherwise use a shuffle join that salts only hot keys, by ``spread_by``, so every input row and nearly every lookup
    row is shuffled once. A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of the rows of all keys larger than
    ``UNSPLIT_ROWS``. Detecting hot keys takes a second scan of ``rows``.
    """
    if can_broadcast(count):
        return rows.join(broadcast(lookup), key, how)
    key_hash, size = xxhash64(key), col("count")
    large_keys = Spill(
        rows.groupBy(key_hash.alias("_digest")).count().where(size > UNSPLIT_ROWS)
    ).rows
    rows_per_salt = max(
        UNSPLIT_ROWS, (large_keys.agg(F.sum(size)).first()[0] or 0) / MAX_HOT_KEYS
    )
    hot_keys = broadcast(
        large_keys.where(size > rows_per_salt).select(
            "_digest", ceil(size / rows_per_salt).alias("_groups")
        )
    )
    num_salts = least(nvl("_groups", lit(1)), lit(NUM_SALTS))

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        is_hot = xxhash64(col(key).try_cast(rows.schema[key].dataType)) == col(
            "_digest"
        )
        return (
            side.join(hot_keys, is_hot, "left")
            .withColumn("_salt", salt_expr)
            .drop(*hot_keys.columns)
        )

    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return (
        add_salt(rows, pmod(xxhash64(spread_by), num_salts))
        .join(replicated_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def with_isolated_session(rows: DataFrame) -> DataFrame:
    """Return ``rows`` bound to a copy of its session, so that config changes do not affect other jobs."""
    spark = rows.sparkSession
    view_name = f"feedgauge_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    already_set = spark.conf.get(key, None) is not None
    if not already_set:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if not already_set:
            spark.conf.unset(key)
