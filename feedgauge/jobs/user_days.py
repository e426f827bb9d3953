"""Keeping each user's daily feed, sent and received counts, so that they can be joined again and again for little.

The logs are shuffled once, when a day is stored. All three tables have the same buckets, so the joins that give the
messenger's user-days and the facts behind the slices run inside each task, over any stretch of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.functions.clock import DateRange
from feedgauge.operators import engagement
from feedgauge.operators.filters import filter_date_range
from feedgauge.sources.bucketed import UserDayTable
from feedgauge.sources.commits import CommitLog
from feedgauge.sources.readers import scan_logs
from feedgauge.sources.schemas import BIGINT, DATE, INT, STRING, columns

USER_DAY_SCHEMA = columns(user_id=BIGINT, event_date=DATE)
USER_PROFILE_DAY_SCHEMA = columns(USER_DAY_SCHEMA, os=STRING, gender=INT, age=INT)


class UserDayTables:
    """The feed, sent and received tables under ``location``.

    The number of ``buckets`` is fixed on first use and defaults to the number of cores. Joins run one task per bucket.
    Even a skewed account with a third of all events has only a few rows per day, and its days are spread across buckets.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        layout_log = CommitLog(spark, f"{location}/_layout")
        if not (layout := layout_log.latest()).number:
            layout = layout_log.append(
                {"buckets": buckets or spark.sparkContext.defaultParallelism},
                after=layout,
            )
        self.buckets = layout.record["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(f"{location} has {self.buckets} buckets, not {buckets}")

        def open_table(
            name: str, key_schema: StructType, measures: tuple[str, ...]
        ) -> UserDayTable:
            schema = columns(key_schema, **dict.fromkeys(measures, BIGINT))
            return UserDayTable(spark, f"{location}/{name}", schema, self.buckets)

        self._feed = open_table(
            "feed", USER_PROFILE_DAY_SCHEMA, engagement.FEED_MEASURES
        )
        self._sent = open_table(
            "sent", USER_PROFILE_DAY_SCHEMA, engagement.SENT_MEASURES
        )
        self._received = open_table(
            "received", USER_DAY_SCHEMA, engagement.RECEIVED_MEASURES
        )

    def store(self, feed: DataFrame, messages: DataFrame) -> None:
        """Overwrite the days in the input, which must hold all their events. Rerun to complete an interrupted write."""
        self._feed.replace_days(engagement.user_feed_daily(feed))
        self._sent.replace_days(engagement.user_sent_daily(messages))
        self._received.replace_days(engagement.user_received_daily(messages))

    def message_days(self, period: DateRange | None = None) -> DataFrame:
        """Return ``user_message_daily`` for the stored days, without a shuffle."""
        return self._with_receipts(period, "full")

    def facts(self, period: DateRange | None = None) -> DataFrame:
        """Return ``user_day_facts`` for the stored days, without a shuffle."""
        return engagement.join_feed_messages(
            self._feed.read(period), self._with_receipts(period, "left")
        )

    def _with_receipts(self, period: DateRange | None, how: str) -> DataFrame:
        return engagement.join_sent_received(
            self._sent.read(period), self._received.read(period).hint("merge"), how
        )


def store_user_days(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    period: DateRange | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write user-day aggregates to tables bucketed by user, optionally limited to ``period``.

    Returns the six measures per user, day and profile for that period, joined from those tables.
    """
    logs = [filter_date_range(log, period) for log in scan_logs(spark, feed, messages)]
    tables = UserDayTables(spark, target, buckets)
    tables.store(*logs)
    return tables.facts(period)
