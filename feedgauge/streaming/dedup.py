"""Ingest the message stream, deduplicating the collector's redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.clock import DateRange, event_day
from feedgauge.operators.calendar import distinct_days
from feedgauge.operators.quality import deduplicate_deliveries
from feedgauge.sources.schemas import (
    BIGINT,
    DATE,
    LOG_DATE,
    MESSAGE_EVENT_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    columns,
)
from feedgauge.sources.tables import EventTable
from feedgauge.streaming.runtime import (
    BATCH_ID,
    BatchKeys,
    FileStreams,
    before_batch,
    held,
    with_batch_id,
)


def message_table(spark: SparkSession, target: str) -> EventTable:
    """Return the deduplicated message table, partitioned by event day.

    It holds the first delivery of each message. Any job can read it as a message log.
    """
    schema = columns(MESSAGE_LOG_SCHEMA, log_date=DATE, batch_id=BIGINT)
    return EventTable(spark, f"{target}/messages", schema, LOG_DATE, BATCH_ID)


def quarantine_table(spark: SparkSession, target: str) -> EventTable:
    """Return the quarantine table for deliveries with a null event time, which cannot be deduplicated."""
    return EventTable(
        spark,
        f"{target}/quarantine",
        columns(MESSAGE_LOG_SCHEMA, batch_id=BIGINT),
        BATCH_ID,
    )


def compact_messages(
    spark: SparkSession, target: str, table: str, period: DateRange | None = None
) -> DataFrame:
    """Compact the ingested messages, for a period or all days, into daily partitions without micro-batch subfolders.

    A day is written only if the stream has ingested more rows for it than ``table`` holds, so late rows cause only
    their own partitions to be rewritten. The stream is append-only, so comparing row counts is enough.
    """
    ingested = message_table(spark, target).read().drop(BATCH_ID)
    compacted = EventTable(
        spark, table, columns(MESSAGE_LOG_SCHEMA, log_date=DATE), LOG_DATE
    )
    in_period = (
        col(LOG_DATE).between(period.first, period.last) if period else lit(True)
    )
    source_counts, target_counts = (
        df.where(in_period).groupBy(LOG_DATE).count()
        for df in (ingested, compacted.read())
    )
    if changed_days := distinct_days(
        source_counts.subtract(target_counts), col(LOG_DATE)
    ):
        compacted.replace_partitions(ingested.where(col(LOG_DATE).isin(changed_days)))
    return compacted.read()


def start_message_dedup(
    spark: SparkSession,
    messages: str,
    target: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends new messages to ``message_table``, dropping duplicates however late they arrive.

    Duplicates share an event time, so a micro-batch is compared only with the day partitions that it has rows for.
    """
    table = message_table(spark, target)

    def deduplicate_and_write(deliveries: DataFrame, batch_id: int) -> None:
        has_null_time = col("time").isNull()
        quarantine_table(spark, target).replace_partitions(
            with_batch_id(deliveries.where(has_null_time), batch_id)
        )
        incoming = deduplicate_deliveries(
            deliveries.where(~has_null_time), MESSAGE_EVENT_SCHEMA
        ).withColumn(LOG_DATE, event_day())
        stored_partitions = before_batch(
            table.read_partitions(distinct_days(deliveries, event_day())), batch_id
        )
        existing = BatchKeys(deliveries, *MESSAGE_EVENT_SCHEMA.names).touched(
            stored_partitions
        )
        join_condition = [
            incoming[name].eqNullSafe(existing[name])
            for name in MESSAGE_EVENT_SCHEMA.names
        ]
        table.replace_partitions(
            with_batch_id(
                incoming.join(existing, join_condition, "left_anti"), batch_id
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as deliveries:
            deduplicate_and_write(deliveries, batch_id)

    streams = FileStreams(spark, target, interval, files_per_batch)
    return streams.start(streams.messages(messages), process_batch)
