"""Stream the six metrics of each time bucket as the bucket closes.

Lateness is determined from each row's ``received_at``, so it does not depend on batch boundaries. Device clocks can
run ahead, so buckets are closed by the collector's clock. Each log has a watermark on that clock, and Spark uses the
minimum of the two. Each row opens a session window that lasts until its bucket closes, so rows for the same user and
bucket merge in Spark's state store and are emitted together with the rest of their bucket.

A log's watermark (``mark``) is the bucket number before which the log is complete. Watermarks are persisted after every
micro-batch and fed back into the query after a restart, because Spark restores only the minimum. When a run finishes
after reading every file of both logs, the slower log's watermark advances to match the faster one. This does not happen
when a run is stopped.

Spark updates a watermark only after a micro-batch, so every bucket and user in a backlog would pass through the state
store. A run therefore starts by finding each log's *horizon*, the watermark reached by the files already landed. Rows
before the horizon are staged in Parquet instead, as totals per bucket and user, and are merged with the state store
output when Spark closes their bucket. A horizon affects only where a row is buffered, never whether it is counted.

A row that was received on time can still land after its bucket has closed. It is then written to ``missed_table``.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    floor,
    lit,
    make_interval,
    session_window,
    timestamp_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.clock import (
    BUCKET_MINUTES,
    EPOCH,
    minutes_interval,
    timestamp_lit,
)
from feedgauge.functions.measures import ctr, totals
from feedgauge.operators.buckets import METRICS
from feedgauge.operators.events import (
    ROW_COUNTS,
    with_feed_row_counts,
    with_message_row_counts,
    in_both_logs,
)
from feedgauge.sources.commits import CommitLog
from feedgauge.sources.folders import ScratchFolder
from feedgauge.sources.schemas import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, columns
from feedgauge.sources.tables import EventTable, PartitionedTable
from feedgauge.streaming.runtime import BATCH_ID, FileStreams, held, with_batch_id

LATENESS_MINUTES = 15
NO_DELAY = "0 seconds"
BUCKET_SECONDS = 60 * BUCKET_MINUTES

BUCKET_METRICS_SCHEMA = columns(
    ts=TIMESTAMP, **{name: DOUBLE if name == "ctr" else BIGINT for name in METRICS}
)
MISSED_COUNTS_SCHEMA = columns(
    ts=TIMESTAMP, user_id=BIGINT, **dict.fromkeys(ROW_COUNTS, BIGINT), batch_id=BIGINT
)
WATERMARKS_SCHEMA = columns(feed_mark=BIGINT, message_mark=BIGINT)
USER_COUNTS_SCHEMA = columns(
    bucket=BIGINT, user_id=BIGINT, **dict.fromkeys(ROW_COUNTS, BIGINT)
)


def bucket_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the table of closed buckets, partitioned by the micro-batch that closed them."""
    return PartitionedTable(
        spark,
        f"{target}/buckets",
        columns(BUCKET_METRICS_SCHEMA, batch_id=BIGINT),
        BATCH_ID,
    )


def missed_table(spark: SparkSession, target: str) -> EventTable:
    """Return the table of counts, per bucket and user, of rows that landed after their bucket closed.

    Use ``landing_delay`` to avoid missing these rows.
    """
    return EventTable(spark, f"{target}/missed", MISSED_COUNTS_SCHEMA, BATCH_ID)


def missed_rows(spark: SparkSession, target: str) -> DataFrame:
    """Count, per bucket, the rows that a bucket stream excluded because they landed after the bucket closed."""
    return (
        missed_table(spark, target)
        .read()
        .groupBy("ts")
        .agg(*totals(ROW_COUNTS))
        .orderBy("ts")
    )


def _epoch_seconds(time: Column) -> Column:
    return (time - timestamp_lit(EPOCH)).cast("long")


def _bucket_start(bucket: Column) -> Column:
    return timestamp_lit(EPOCH) + minutes_interval(BUCKET_MINUTES) * bucket


def _bucket_number(ts: Column) -> Column:
    return floor(_epoch_seconds(ts) / BUCKET_SECONDS)


@dataclass(frozen=True)
class BucketClosePolicy:
    """Defines when a bucket closes and which rows it accepts.

    A bucket accepts rows received until ``lateness`` minutes after its end, and waits ``landing_delay`` for them to land.

    With ``wait_for_both``, the end of a run does not mark the slower log as complete, so either log may lag by any
    number of runs. Buckets are numbered from the epoch here, which is where Spark's watermarks start.
    """

    lateness: int = LATENESS_MINUTES
    landing_delay: str = NO_DELAY
    wait_for_both: bool = False

    def mark(self, received_at: Column) -> Column:
        """Return the watermark, as a bucket number, that a row received at ``received_at`` advances its log to."""
        return floor(
            (_epoch_seconds(received_at) - 60 * self.lateness - self._delay())
            / BUCKET_SECONDS
        )

    def arrivals(self, log: DataFrame, horizon: int = 0) -> DataFrame:
        """Return each row with its bucket start ``ts`` (null if late or missing a time) and an ``is_backlog`` flag."""
        time = col("time")
        received_at = col("received_at")
        second = expr("INTERVAL 1 SECOND")
        # Per row, comparing timestamps is far cheaper than timestamp arithmetic or computing bucket numbers.
        windowed = log.withColumn(
            "own",
            window(coalesce(time, timestamp_lit(EPOCH)), f"{BUCKET_MINUTES} minutes"),
        )
        is_before_end = lit(self.lateness >= 0) & (received_at < col("own.end"))
        is_on_time = is_before_end | (
            received_at < col("own.end") + second * (60 * self.lateness)
        )
        ts = when(time.isNotNull() & is_on_time, col("own.start")).alias("ts")
        horizon_start = _bucket_start(lit(horizon))
        received_cutoff = horizon_start + second * (self._delay() + 60 * self.lateness)
        is_backlog = (received_at < received_cutoff) & (
            time.isNull() | (time < horizon_start)
        )
        return windowed.select(
            ts, "received_at", "user_id", *ROW_COUNTS, is_backlog.alias("is_backlog")
        )

    def _delay(self) -> Column:
        return _epoch_seconds(
            timestamp_lit(EPOCH) + lit(self.landing_delay).cast("interval")
        )


def _apply_watermark(
    arrivals: DataFrame, watermarks: DataFrame, policy: BucketClosePolicy
) -> DataFrame:
    """Watermark a log's non-backlog rows on ``clock``, with ``stays_open`` as the session gap until their bucket closes.

    Each watermark also adds a sentinel row to the last bucket that it closes. This tells the sink which buckets Spark
    has closed, even when they are empty.
    """
    watermark = col("mark")
    bucket = col("bucket")
    is_sentinel = col("is_blank")
    bucket_cols = {
        "bucket": _bucket_number(col("ts")),
        "mark": policy.mark(col("received_at")),
    }
    live_rows = arrivals.where(~col("is_backlog")).withColumns(bucket_cols)
    rows = live_rows.unionByName(watermarks.toDF("mark"), allowMissingColumns=True)
    with_sentinels = rows.withColumn("is_blank", explode(lit([False, True]))).select(
        *(
            when(is_sentinel, watermark - 1).otherwise(col(name)).alias(name)
            for name in ("bucket", "mark")
        ),
        *(
            when(~is_sentinel, col(name)).alias(name)
            for name in ("user_id", *ROW_COUNTS)
        ),
    )
    # A row without a bucket gets a zero gap. It advances the watermark, and the session window then drops it.
    gap_minutes = coalesce(bucket + 1 - watermark, lit(0)) * BUCKET_MINUTES
    session_gap = make_interval(hours=floor(gap_minutes / 60), mins=gap_minutes % 60)
    timestamped = with_sentinels.withColumns(
        {
            "clock": timestamp_seconds(watermark * BUCKET_SECONDS),
            "stays_open": session_gap,
        }
    )
    return timestamped.withWatermark("clock", NO_DELAY)


def _union_closed_totals_and_arrivals(
    feed: DataFrame,
    messages: DataFrame,
    watermarks: DataFrame,
    policy: BucketClosePolicy,
) -> DataFrame:
    """Union the per-user totals of newly closed buckets, flagged ``is_closed``, with the micro-batch's input rows."""
    closed_totals = (
        _apply_watermark(feed, watermarks.select("feed_mark"), policy)
        .union(_apply_watermark(messages, watermarks.select("message_mark"), policy))
        .groupBy(session_window("clock", col("stays_open")), "bucket", "user_id")
        .agg(*totals(ROW_COUNTS))
        .select(
            lit(True).alias("is_closed"),
            _bucket_start(col("bucket")).alias("ts"),
            "user_id",
            *ROW_COUNTS,
        )
    )
    return closed_totals.unionByName(
        feed.union(messages).withColumn("is_closed", lit(False)),
        allowMissingColumns=True,
    )


def _aggregate_batch(
    batch_df: DataFrame, policy: BucketClosePolicy, first_open: int
) -> DataFrame:
    """Aggregate a micro-batch into the columns of ``USER_COUNTS_SCHEMA`` and ``WATERMARKS_SCHEMA``.

    Rows buffered in the state store get a null bucket and user.
    """
    is_closed = col("is_closed")
    is_backlog = col("is_backlog")
    ts = col("ts")
    needs_keys = is_backlog | is_closed | (ts < _bucket_start(lit(first_open)))
    keys = (when(needs_keys, col(name)).alias(name) for name in ("ts", "user_id"))
    max_received = (
        F.max(when(col(count_col) > 0, col("received_at")))
        for count_col in ("feed_rows", "messages")
    )
    watermarks = (
        policy.mark(received_at).alias(name)
        for name, received_at in zip(WATERMARKS_SCHEMA.names, max_received)
    )
    aggregated = batch_df.groupBy(*keys, is_closed, is_backlog).agg(
        *totals(ROW_COUNTS), *watermarks
    )
    return aggregated.withColumn("bucket", _bucket_number(ts)).drop("ts")


def _merge_user_counts(backlog: DataFrame, closed: DataFrame) -> DataFrame:
    """Merge backlog and state store counts into one ``USER_COUNTS_SCHEMA`` row per bucket and user.

    A bucket contained entirely in one micro-batch's backlog is already at that grain, so only the others are shuffled.
    """
    counts = backlog.unionByName(closed, allowMissingColumns=True)
    batch_id = col(BATCH_ID)
    is_single_batch = every(batch_id.isNotNull()) & (F.min(batch_id) == F.max(batch_id))
    split_buckets = broadcast(
        counts.groupBy("bucket")
        .agg(is_single_batch.alias("is_whole"))
        .where(~col("is_whole"))
    )
    regrouped = (
        counts.join(split_buckets, "bucket", "left_semi")
        .groupBy("bucket", "user_id")
        .agg(*totals(ROW_COUNTS))
    )
    return (
        counts.join(split_buckets, "bucket", "left_anti")
        .drop(BATCH_ID)
        .unionByName(regrouped)
    )


def _compute_bucket_metrics(user_counts: DataFrame) -> DataFrame:
    """Compute metrics for buckets present in both logs, from one ``USER_COUNTS_SCHEMA`` row per bucket and user."""
    count_cols = {"feed_users": "feed_rows", "message_users": "messages"}
    user_aggs = (
        count(when(col(count_col) > 0, col("user_id"))).alias(name)
        for name, count_col in count_cols.items()
    )
    bucket_totals = (
        user_counts.groupBy("bucket")
        .agg(*user_aggs, *totals(ROW_COUNTS))
        .where(in_both_logs())
    )
    return bucket_totals.withColumns(
        {"ts": _bucket_start(col("bucket")), "ctr": ctr()}
    ).select(*BUCKET_METRICS_SCHEMA.names)


class StreamProgress(NamedTuple):
    """A stream's progress after a micro-batch. ``closings`` counts the batches that have written to the bucket table.

    The ``horizons`` of the two logs cover the files that arrived by the ``landed`` times. ``waiting`` lists the folders
    that hold backlog rows of open buckets, each with its last bucket.
    """

    batch_id: int = -1
    feed_mark: int = 0
    message_mark: int = 0
    first_open: int = 0
    closings: int = 0
    horizons: Sequence[int] = (0, 0)
    landed: Sequence[int] = (-1, -1)
    waiting: Sequence[tuple[str, int]] = ()


class BucketStream:
    """Appends each closed bucket once to ``bucket_table``. Subclasses can extend how buckets and missed rows are handled.

    Progress is committed after all writes of a micro-batch, so a replay repeats those writes with the same rows.
    """

    def __init__(
        self, streams: FileStreams, policy: BucketClosePolicy = BucketClosePolicy()
    ) -> None:
        self._streams, self._closing = streams, policy
        self._log = CommitLog(streams.spark, f"{streams.target}/progress")
        self._marks = CommitLog(streams.spark, f"{streams.target}/marks")
        self._commit = self._log.latest()
        self._spark_knows_marks = self.progress.batch_id < 0
        self._backlog = f"{streams.target}/backlog"
        self._own_folders: dict[str, ScratchFolder] = {}

    @property
    def progress(self) -> StreamProgress:
        return StreamProgress(**self._commit.record.get("progress", {}))

    def start(self, feed: str, messages: str) -> StreamingQuery:
        """Start the query. Without a trigger interval, block until the run finishes."""
        streams = self._streams
        logs = with_feed_row_counts(streams.feed(feed)), with_message_row_counts(
            streams.messages(messages)
        )
        # Rate-limited batches close buckets incrementally, and a replay must reuse the original backlog/live split.
        if not streams.files_per_batch and not streams.will_replay(
            self.progress.batch_id
        ):
            self._move_horizons(feed, messages)
        arrivals = map(self._closing.arrivals, logs, self.progress.horizons)
        stream_df = _union_closed_totals_and_arrivals(
            *arrivals, streams.records(self._marks, WATERMARKS_SCHEMA), self._closing
        )
        if streams.interval:
            return streams.start(stream_df, self._take_batch)
        return streams.catch_up(
            stream_df, self._take_batch, then=self._declare_complete
        )

    def store_closed(self, buckets: DataFrame, batch_id: int) -> None:
        bucket_table(self._streams.spark, self._streams.target).replace_partitions(
            with_batch_id(buckets, batch_id)
        )

    def store_missed(self, counts: DataFrame, batch_id: int) -> None:
        missed_table(self._streams.spark, self._streams.target).replace_partitions(
            with_batch_id(counts, batch_id)
        )

    def _record(self, progress: StreamProgress) -> None:
        self._commit = self._log.append(
            {"progress": progress._asdict()}, after=self._commit
        )

    def _move_horizons(self, *sources: str) -> None:
        previous, horizons, landed = self.progress, [], []
        watermark = self._closing.mark(col("received_at")).alias("mark")
        for source, horizon, previous_landed in zip(
            sources, previous.horizons, previous.landed
        ):
            latest = (
                self._streams.last_arrival(source, previous_landed)
                .select(watermark, "landed")
                .first()
            )
            horizons.append(max(horizon, latest.mark or 0))
            landed.append(previous_landed if latest.landed is None else latest.landed)
        if horizons != list(previous.horizons):
            self._record(previous._replace(horizons=horizons, landed=landed))

    def _set_down(self, batch_df: DataFrame) -> tuple[DataFrame, str]:
        """Stage a micro-batch in a new backlog folder, and return the staged DataFrame and the folder name."""
        folder = ScratchFolder(self._streams.spark, self._backlog, "batch")
        self._own_folders[folder.name] = folder
        batch_df.write.parquet(folder.location)
        return (
            self._streams.spark.read.schema(batch_df.schema).parquet(folder.location),
            folder.name,
        )

    def _waiting_rows(
        self, folders: Sequence[str], start_bucket: int, stop_bucket: int
    ) -> DataFrame:
        reader = self._streams.spark.read.schema(
            columns(USER_COUNTS_SCHEMA, is_backlog=BOOLEAN, batch_id=BIGINT)
        )
        staged = reader.parquet(*(f"{self._backlog}/{name}" for name in folders))
        return staged.where(
            col("is_backlog") & col("bucket").between(start_bucket, stop_bucket - 1)
        ).drop("is_backlog")

    def _announce(self, *watermarks: int) -> None:
        if max(watermarks) > self.progress.first_open:
            self._marks.append(
                dict(zip(WATERMARKS_SCHEMA.names, watermarks)),
                after=self._marks.latest(),
            )
        self._spark_knows_marks = True

    def _declare_complete(self) -> None:
        watermarks = self.progress.feed_mark, self.progress.message_mark
        complete_before = (
            min(watermarks) if self._closing.wait_for_both else max(watermarks)
        )
        self._announce(complete_before, complete_before)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.progress
        if batch_id <= previous.batch_id:
            # This batch is already committed, but Spark saves its state only when the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return

        batch_counts = with_batch_id(
            _aggregate_batch(batch_df, self._closing, previous.first_open), batch_id
        )
        batch_counts, folder = (
            self._set_down(batch_counts)
            if max(previous.horizons) > previous.first_open
            else (batch_counts, None)
        )
        is_closed = col("is_closed")
        bucket = col("bucket")
        is_missed = ~is_closed & (bucket < previous.first_open)
        pending_bucket = when(col("is_backlog") & ~is_missed, bucket)

        with nullcontext() if folder else held(batch_counts):
            missed_count, last_pending_bucket, *new_positions = batch_counts.agg(
                count_if(is_missed),
                *map(
                    F.max,
                    (
                        pending_bucket,
                        *WATERMARKS_SCHEMA.names,
                        when(is_closed, bucket + 1),
                    ),
                ),
            ).first()
            if missed_count:
                counts = batch_counts.where(is_missed).select(
                    _bucket_start(bucket).alias("ts"), "user_id", *ROW_COUNTS
                )
                self.store_missed(counts, batch_id)

            updates = zip((*WATERMARKS_SCHEMA.names, "first_open"), new_positions)
            current = previous._replace(
                **{
                    name: max(getattr(previous, name), value or 0)
                    for name, value in updates
                }
            )
            pending_folders = dict(previous.waiting) | (
                {} if last_pending_bucket is None else {folder: last_pending_bucket}
            )
            if current.first_open > previous.first_open:
                counts = batch_counts.where(is_closed).select(*USER_COUNTS_SCHEMA.names)
                if pending_folders:
                    counts = _merge_user_counts(
                        self._waiting_rows(
                            list(pending_folders),
                            previous.first_open,
                            current.first_open,
                        ),
                        counts,
                    )
                with held(_compute_bucket_metrics(counts)) as metrics:
                    if metrics.count():
                        self.store_closed(metrics, batch_id)
                        current = current._replace(closings=previous.closings + 1)

        pending_folders = {
            name: last_bucket
            for name, last_bucket in pending_folders.items()
            if last_bucket >= current.first_open
        }
        self._record(
            current._replace(batch_id=batch_id, waiting=list(pending_folders.items()))
        )
        for name in self._own_folders.keys() - pending_folders.keys():
            self._own_folders.pop(name).remove()
        watermarks = current.feed_mark, current.message_mark
        if not self._spark_knows_marks and watermarks != (
            previous.feed_mark,
            previous.message_mark,
        ):
            self._announce(*watermarks)


def start_bucket_metrics(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    lateness: int = LATENESS_MINUTES,
    landing_delay: str = NO_DELAY,
    wait_for_both: bool = False,
) -> StreamingQuery:
    """Start a stream that appends each closed bucket once to ``bucket_table``."""
    streams = FileStreams(spark, target, interval, files_per_batch)
    return BucketStream(
        streams, BucketClosePolicy(lateness, landing_delay, wait_for_both)
    ).start(feed, messages)
