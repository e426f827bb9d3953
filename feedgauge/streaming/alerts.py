"""Streaming anomaly alerts, evaluated as each time bucket closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit
from pyspark.sql.streaming import StreamingQuery

from feedgauge.operators.alerts import DASHBOARD_URL, alert_messages
from feedgauge.operators.buckets import unpivot_metrics
from feedgauge.operators.detectors import (
    DEFAULT_DETECTOR_CONFIG,
    DetectorConfig,
    evaluate_detectors,
    filter_alerts,
)
from feedgauge.sources.outbox import DEFAULT_CHAT, Outbox, recipient
from feedgauge.sources.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, columns
from feedgauge.sources.tables import PartitionedTable
from feedgauge.streaming.buckets import (
    BUCKET_METRICS_SCHEMA,
    LATENESS_MINUTES,
    NO_DELAY,
    BucketStream,
    BucketClosePolicy,
)
from feedgauge.streaming.runtime import BATCH_ID, FileStreams, with_batch_id

LIVE_ALERT = "live_alert"
MISSED_ROWS = "missed_rows"
MISSED_ROWS_TEMPLATE = "%d rows landed after their buckets had closed and were not judged\nBuckets: %s to %s"

ALERTS_SCHEMA = columns(
    metric=STRING,
    ts=TIMESTAMP,
    detector=STRING,
    value=DOUBLE,
    baseline=DOUBLE,
    deviation=DOUBLE,
    batch_id=BIGINT,
)


def open_alert_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Open the alerts table, partitioned by the micro-batch that raised each alert."""
    return PartitionedTable(spark, f"{target}/alerts", ALERTS_SCHEMA, BATCH_ID)


class MetricRingBuffer:
    """A ring buffer of the last ``length`` values of each metric, so anomaly detection never scans the full history.

    Successive bucket-close operations alternate between two slots (double buffering), so the previous state is still
    available if an operation is interrupted and retried.
    """

    SLOTS = 2

    def __init__(self, spark: SparkSession, target: str, length: int) -> None:
        self._table = PartitionedTable(
            spark, f"{target}/recent", columns(BUCKET_METRICS_SCHEMA, slot=INT), "slot"
        )
        self._length = length

    def after(self, close_count: int) -> DataFrame:
        """Read the buffer state after ``close_count`` bucket-close operations."""
        return self._table.read_partitions([close_count % self.SLOTS]).drop("slot")

    def push(self, buckets: DataFrame, close_count: int) -> None:
        """Add the buckets from close operation ``close_count + 1``, evicting the oldest entries."""
        latest_buckets = (
            self.after(close_count)
            .unionByName(buckets)
            .orderBy(desc("ts"))
            .limit(self._length)
        )
        self._table.replace_partitions(
            latest_buckets.withColumn("slot", lit((close_count + 1) % self.SLOTS))
        )


class AlertStream(BucketStream):
    """A bucket stream that detects anomalies in closed buckets and notifies chat ``to`` of alerts and late rows."""

    def __init__(
        self,
        streams: FileStreams,
        close_policy: BucketClosePolicy,
        outbox: Outbox,
        to: Column,
        dashboard: str,
        tuning: DetectorConfig,
    ) -> None:
        super().__init__(streams, close_policy)
        self._outbox = outbox
        self._to = to
        self._dashboard = dashboard
        self._tuning = tuning
        self._alerts = open_alert_table(streams.spark, streams.target)
        self._recent = MetricRingBuffer(streams.spark, streams.target, tuning.memory)

    def store_closed(self, buckets: DataFrame, batch_id: int) -> None:
        super().store_closed(buckets, batch_id)
        close_count = self.progress.closings
        history = with_batch_id(buckets, batch_id).unionByName(
            self._recent.after(close_count), allowMissingColumns=True
        )
        detector_results = evaluate_detectors(unpivot_metrics(history), self._tuning)
        self._alerts.replace_partitions(
            filter_alerts(detector_results).where(col(BATCH_ID).isNotNull())
        )
        texts = alert_messages(
            self._alerts.read_partitions([batch_id]), self._dashboard
        )
        run = F.min("ts").over(Window.partitionBy(BATCH_ID))
        self._outbox.write_texts(
            LIVE_ALERT,
            run,
            texts.withColumn("recipient", self._to),
            col("metric"),
            col("ts"),
        )
        self._recent.push(buckets, close_count)

    def store_missed(self, counts: DataFrame, batch_id: int) -> None:
        super().store_missed(counts, batch_id)
        row_count = F.sum(col("feed_rows") + col("messages"))
        min_ts = F.min("ts")
        max_ts = F.max("ts")
        message = format_string(
            MISSED_ROWS_TEMPLATE,
            row_count,
            min_ts.cast("string"),
            max_ts.cast("string"),
        )
        notification = counts.agg(
            min_ts.alias("since"), message.alias("message"), self._to.alias("recipient")
        )
        self._outbox.write_texts(
            MISSED_ROWS,
            lit(batch_id),
            notification,
            lit(f"batch {batch_id}"),
            col("since"),
        )


def start_alerts(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    outbox: str,
    chat: str | None = None,
    dashboard: str = DASHBOARD_URL,
    interval: str | None = None,
    files_per_batch: int | None = None,
    lateness: int = LATENESS_MINUTES,
    landing_delay: str = NO_DELAY,
    tuning: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    fallback_chat: str = DEFAULT_CHAT,
    wait_for_both: bool = False,
) -> StreamingQuery:
    """Start a query that evaluates buckets as they close and writes each alert once to the alerts table and outbox."""
    streams = FileStreams(spark, target, interval, files_per_batch)
    close_policy = BucketClosePolicy(lateness, landing_delay, wait_for_both)
    stream = AlertStream(
        streams,
        close_policy,
        Outbox(spark, outbox),
        recipient(chat, fallback_chat),
        dashboard,
        tuning,
    )
    return stream.start(feed, messages)
