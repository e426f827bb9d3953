"""Common transformations of the raw events, shared by many operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from feedgauge.functions.clock import BUCKET_MINUTES, bucket_start, event_day
from feedgauge.functions.labels import PROFILE_COLUMNS, dimension_value
from feedgauge.functions.measures import action_flags

ACTIVITY_MEASURES = ("views", "likes", "messages")
ROW_COUNTS = ("feed_rows", *ACTIVITY_MEASURES)


def with_date(events: DataFrame) -> DataFrame:
    """Drop events with a null ``time`` and add the event day as ``date``."""
    return events.where(col("time").isNotNull()).withColumn("date", event_day())


def with_time_bucket(events: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add the start of each event's time bucket as ``ts``."""
    return events.withColumn("ts", bucket_start("time", minutes))


def aggregate_by_slice(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by group and each non-null profile value, labelled by ``dimension`` and ``dimension_value``.

    Grouping sets preserve the key types, so keys are cast to strings only after the aggregation.
    """
    aggregated = df.groupingSets(
        [[*group_cols, name] for name in PROFILE_COLUMNS], *group_cols, *PROFILE_COLUMNS
    ).agg(*aggregates)
    dimension = coalesce(
        *(when(col(name).isNotNull(), name) for name in PROFILE_COLUMNS)
    ).alias("dimension")
    labelled = aggregated.select(
        dimension,
        coalesce(*map(dimension_value, PROFILE_COLUMNS)).alias("dimension_value"),
        "*",
    )
    return labelled.dropna("all", subset=list(PROFILE_COLUMNS)).drop(*PROFILE_COLUMNS)


def union_logs(feed: DataFrame, messages: DataFrame, label: str) -> DataFrame:
    """Union both logs, prepending a source column named by ``label`` that holds ``feed`` or ``messages``."""
    labelled_feed = feed.select(lit("feed").alias(label), "*")
    return labelled_feed.unionByName(messages.select(lit("messages").alias(label), "*"))


def with_feed_row_counts(feed: DataFrame) -> DataFrame:
    """Add the ``ROW_COUNTS`` indicator columns to the feed log."""
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    return feed.select(
        "*", one.alias("feed_rows"), *action_flags(), zero.alias("messages")
    )


def with_message_row_counts(messages: DataFrame) -> DataFrame:
    """Add the ``ROW_COUNTS`` indicator columns to the message log."""
    return messages.withColumns(
        {name: lit(name == "messages").cast("long") for name in ROW_COUNTS}
    )


def activity_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs with 0/1 indicators for ``feed_rows``, ``views``, ``likes`` and ``messages``."""
    common_cols = [
        *(name for name in feed.columns if name in messages.columns),
        *ROW_COUNTS,
    ]
    return (
        with_feed_row_counts(feed)
        .select(*common_cols)
        .union(with_message_row_counts(messages).select(*common_cols))
    )


def in_both_logs() -> Column:
    """Return a predicate that is true when aggregated ``activity_rows`` include rows from both logs."""
    return (col("feed_rows") > 0) & (col("messages") > 0)
