"""Last-touch attribution of each like to the user's latest view of the same post within a one-hour lookback.

Events are bucketed into time slots, and views near the end of a slot are replicated to the next one. Each like is then
matched within its own slot using a running maximum, which avoids both a self-join and sorting a user's full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from feedgauge.functions.clock import (
    bucket_end,
    bucket_start,
    minutes_interval,
    seconds_between,
)
from feedgauge.functions.measures import is_like, is_view

LOOKBACK_MINUTES = 60

# Must be a multiple of LOOKBACK_MINUTES and divide a day evenly.
SLOT_MINUTES = 360

ATTRIBUTION_KEY = ("user_id", "post_id")


def attribution_events(feed: DataFrame) -> DataFrame:
    """Return views and likes with a non-null user, post and time, with one row for each ``slot`` they apply to."""
    slot = col("slot")
    next_slot = col("following")
    slot_bounds = {
        "slot": bucket_start(minutes=SLOT_MINUTES),
        "following": bucket_end(minutes=SLOT_MINUTES),
    }
    return (
        feed.where(is_view() | is_like())
        .dropna(subset=[*ATTRIBUTION_KEY, "time"])
        .withColumns(slot_bounds)
        .withColumn(
            "reaches_on",
            is_view() & (bucket_end(minutes=LOOKBACK_MINUTES) == next_slot),
        )
        .withColumn(
            "slot",
            explode(
                when(col("reaches_on"), array(slot, next_slot)).otherwise(array(slot))
            ),
        )
        .select(*ATTRIBUTION_KEY, "slot", "time", is_like().alias("is_like"))
    )


def attribute_likes(events: DataFrame) -> DataFrame:
    """Match each distinct like in ``attribution_events`` output to the latest view in its lookback window.

    ``view_time`` and ``delay_seconds`` are null for unmatched likes.
    """
    is_like_event = col("is_like")
    event_time = col("time")
    view_time = col("view_time")
    running_window = Window.partitionBy(*ATTRIBUTION_KEY, "slot").orderBy("time")
    return (
        events.select(*ATTRIBUTION_KEY, "slot", event_time, is_like_event)
        .distinct()
        .withColumn(
            "view_time", F.max(when(~is_like_event, event_time)).over(running_window)
        )
        .where(is_like_event)
        .withColumn(
            "view_time",
            when(
                view_time + minutes_interval(LOOKBACK_MINUTES) >= event_time, view_time
            ),
        )
        .select(
            *ATTRIBUTION_KEY,
            event_time.alias("like_time"),
            view_time,
            seconds_between(view_time, event_time).alias("delay_seconds"),
        )
    )
