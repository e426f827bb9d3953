"""Streaming attribution of likes to the views that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.clock import DateRange, event_day
from feedgauge.operators.attribution import (
    ATTRIBUTION_KEY,
    attribute_likes,
    attribution_events,
)
from feedgauge.sources.schemas import BIGINT, BOOLEAN, DATE, TIMESTAMP, columns
from feedgauge.sources.tables import EventTable, LandingTable
from feedgauge.streaming.runtime import BATCH_ID, BatchKeys, FileStreams, with_batch_id
from feedgauge.streaming.state import StateTable

ATTRIBUTED_LIKES_SCHEMA = columns(
    user_id=BIGINT,
    post_id=BIGINT,
    like_time=TIMESTAMP,
    view_time=TIMESTAMP,
    delay_seconds=BIGINT,
    date=DATE,
)
REACTIONS = columns(
    user_id=BIGINT,
    post_id=BIGINT,
    time=TIMESTAMP,
    is_like=BOOLEAN,
    slot=TIMESTAMP,
    date=DATE,
)


def _match_table(spark: SparkSession, target: str) -> EventTable:
    return EventTable(
        spark,
        f"{target}/matches",
        columns(ATTRIBUTED_LIKES_SCHEMA, batch_id=BIGINT),
        "date",
        BATCH_ID,
    )


def read_attributed_likes(spark: SparkSession, target: str) -> DataFrame:
    """Return each like with its ``date`` and closest matched view. Later matches can only find a closer view."""
    closest_view_aggs = F.max("view_time").alias("view_time"), F.min(
        "delay_seconds"
    ).alias("delay_seconds")
    return (
        _match_table(spark, target)
        .read()
        .groupBy(*ATTRIBUTION_KEY, "like_time", "date")
        .agg(*closest_view_aggs)
        .select(*ATTRIBUTED_LIKES_SCHEMA.names)
    )


def compact_likes(
    spark: SparkSession, target: str, table: str, period: DateRange | None = None
) -> DataFrame:
    """Compact the stream's current matches for ``period`` (default: all days) into a table with one row per like."""
    likes = read_attributed_likes(spark, target)
    compacted_table = EventTable(spark, table, ATTRIBUTED_LIKES_SCHEMA, "date")
    compacted_table.replace_partitions(
        likes.where(col("date").between(period.first, period.last)) if period else likes
    )
    return compacted_table.read()


def start_like_attribution(
    spark: SparkSession,
    feed: str,
    target: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``read_attributed_likes`` up to date, even when a view arrives days after its like.

    A stream-stream join would have to drop late views or keep unbounded state in memory, so views and likes are
    stored in a date-partitioned state table instead. Each micro-batch recomputes attribution only for its own
    (user, post, slot) keys and appends those matches without rewriting any others.
    """
    state = StateTable(spark, f"{target}/state", REACTIONS, "date", LandingTable)
    join_keys = [*ATTRIBUTION_KEY, "slot"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, existing_df = state.add(batch_df, batch_id)
        affected_df = (
            BatchKeys(new_df, *join_keys)
            .touched(existing_df)
            .join(new_df, join_keys, "left_semi")
        )
        attributed_df = attribute_likes(new_df.unionByName(affected_df)).withColumn(
            "date", event_day("like_time")
        )
        _match_table(spark, target).replace_partitions(
            with_batch_id(attributed_df, batch_id)
        )

    streams = FileStreams(spark, target, interval, files_per_batch)
    return streams.start(
        attribution_events(streams.feed(feed)).withColumn("date", event_day("slot")),
        process_batch,
    )
