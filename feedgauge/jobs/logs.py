"""Jobs that ingest, audit and rewrite the feed and message logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, localtimestamp, when
from pyspark.sql.types import StructType

from feedgauge.functions.clock import DateRange, event_day, timestamp_lit
from feedgauge.operators.events import union_logs
from feedgauge.operators.filters import filter_date_range
from feedgauge.operators.quality import deduplicate_in_time_order, log_quality_audit
from feedgauge.sources import schemas
from feedgauge.sources.exports import parse_feed_lines, parse_message_lines
from feedgauge.sources.readers import scan_feed_actions, scan_logs
from feedgauge.sources.schemas import BIGINT, DATE, LOG_DATE, STRING, TIMESTAMP, columns
from feedgauge.sources.tables import EventTable, LandingTable
from feedgauge.sources.zones import LOG_FILE, ZONES_FOLDER, ZoneMap
from feedgauge.streaming.runtime import BATCH_ID, FileStreams, with_batch_id

COMPACTED_FEED_SCHEMA = columns(
    schemas.FEED_LOG_SCHEMA, deliveries=BIGINT, log_date=DATE
)
LOAD_RECORD_SCHEMA = columns(
    schemas.EXPORT_LINES_SCHEMA,
    source_file=STRING,
    reason=STRING,
    received_at=TIMESTAMP,
    to=STRING,
    log_date=DATE,
    batch_id=BIGINT,
)


def load_feed_export(
    spark: SparkSession,
    export: str,
    target: str,
    text: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Load tab-separated feed lines into a typed, date-partitioned log and quarantine invalid lines."""
    return _load_export(
        spark, export, target, text, now, parse_feed_lines, schemas.FEED_EVENT_SCHEMA
    )


def load_message_export(
    spark: SparkSession,
    export: str,
    target: str,
    text: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Load JSON message lines into a typed, date-partitioned log and quarantine invalid lines."""
    return _load_export(
        spark,
        export,
        target,
        text,
        now,
        parse_message_lines,
        schemas.MESSAGE_EVENT_SCHEMA,
    )


def _load_export(
    spark: SparkSession,
    export: str,
    target: str,
    text: bool,
    now: datetime | None,
    parse: Callable[[DataFrame], DataFrame],
    event_schema: StructType,
) -> DataFrame:
    """Sort the lines of new export files into ``lines/to=log`` and ``lines/to=quarantine`` under ``target``.

    The two are partitions of one table, so a line is parsed once and lands in exactly one of them. The files
    are plain ``text``, or Parquet with ``line_id`` and ``line``. They are read as a stream that stops when it
    has caught up: its checkpoint remembers them, so loading them again adds nothing. Rows count as received
    ``now``, by default the session's local time. Returns the outcome of every line loaded so far.
    """
    table = LandingTable(
        spark,
        f"{target}/lines",
        columns(event_schema, LOAD_RECORD_SCHEMA),
        "to",
        LOG_DATE,
        BATCH_ID,
    )
    is_rejected = col("reason").isNotNull()
    metadata_cols = {
        "to": when(is_rejected, "quarantine").otherwise("log"),
        "line": when(is_rejected, col("line")),
        "received_at": timestamp_lit(now) if now else localtimestamp(),
        LOG_DATE: event_day(),
    }

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        table.replace_partitions(
            with_batch_id(parse(lines).withColumns(metadata_cols), batch_id)
        )

    streams = FileStreams(spark, target)
    streams.start(streams.lines(export, text), write_batch).awaitTermination()
    return table.read().select("line_id", *event_schema.names, "reason")


def audit_logs(spark: SparkSession, feed: str, messages: str) -> DataFrame:
    """Count the missing, invalid, duplicate and late rows of both logs per arrival date."""
    return log_quality_audit(*scan_logs(spark, feed, messages))


def map_zones(
    spark: SparkSession, feed: str, messages: str, target: str | None = None
) -> DataFrame:
    """Record the time range of each new file in both logs, so other jobs can skip files without opening them.

    The zone maps are written to each log's own directory, where all jobs pick them up, or to ``feed`` and
    ``messages`` under ``target`` if it is given. Returns the zone map entry of every file.
    """

    def refresh_zone_map(name: str, source: str) -> DataFrame:
        return ZoneMap(
            spark, f"{target}/{name}" if target else f"{source}/{ZONES_FOLDER}"
        ).refresh(source)

    scan_logs(spark, feed, messages)
    return union_logs(
        refresh_zone_map("feed", feed),
        refresh_zone_map("messages", messages),
        label="log_name",
    ).drop(LOG_FILE)


def store_logs_by_day(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    period: DateRange | None = None,
) -> DataFrame:
    """Copy both logs unchanged to a data directory, partitioned by event date and optionally limited to ``period``.

    A daily job then reads only the partitions it needs, whereas with ``map-zones`` it still scans every file that
    contains a late-arriving row for those dates. Returns the row count per log and date.
    """

    def write_and_count(log: DataFrame, schema: StructType, name: str) -> DataFrame:
        table = EventTable(
            spark, f"{target}/{name}.parquet", columns(schema, log_date=DATE), LOG_DATE
        )
        table.replace_partitions(
            filter_date_range(log, period).withColumn(LOG_DATE, event_day())
        )
        return table.read().groupBy(LOG_DATE).agg(count("*").alias("rows"))

    logs = scan_logs(spark, feed, messages)
    counts = map(
        write_and_count,
        logs,
        (schemas.FEED_LOG_SCHEMA, schemas.MESSAGE_LOG_SCHEMA),
        ("feed_actions", "message_actions"),
    )
    return union_logs(*counts, label="log_name")


def compact_feed_log(
    spark: SparkSession, feed: str, target: str, period: DateRange | None = None
) -> DataFrame:
    """Deduplicate the feed log and rewrite it partitioned by event date, optionally limited to ``period``.

    Events with a null timestamp go to a separate partition. A rerun overwrites the partitions that it writes.
    """
    events = deduplicate_in_time_order(
        filter_date_range(scan_feed_actions(spark, feed), period),
        schemas.FEED_EVENT_SCHEMA,
    )
    table = LandingTable(spark, target, COMPACTED_FEED_SCHEMA, LOG_DATE)
    table.replace_partitions(
        events.withColumn(LOG_DATE, event_day()).sortWithinPartitions(LOG_DATE, "time")
    )
    return table.read().drop(LOG_DATE)
