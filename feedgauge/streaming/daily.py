"""Incrementally maintained daily tables that stay exact however late a row arrives.

With unbounded lateness, Spark's state store could never evict a day. State is therefore kept in tables partitioned by
day. A micro-batch reads only the partitions that it has rows for, shuffles only the stored rows that match its keys,
and computes a delta for each published metric. The metrics are the sums of those deltas.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.labels import PROFILE_COLUMNS
from feedgauge.functions.measures import ctr, totals
from feedgauge.operators import engagement
from feedgauge.operators.activity import count_actions
from feedgauge.operators.calendar import distinct_days
from feedgauge.operators.engagement import (
    FEED_MEASURES,
    RECEIVED_MEASURES,
    SENT_MEASURES,
    USER_DAY_KEY,
    USER_PROFILE_DAY_KEY,
)
from feedgauge.operators.events import ACTIVITY_MEASURES, with_date
from feedgauge.operators.slices import profile_slices
from feedgauge.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MEASURES,
    STRING,
    columns,
)
from feedgauge.sources.slice_table import create_slice_table
from feedgauge.sources.tables import EventTable, PartitionedTable
from feedgauge.streaming.runtime import BatchKeys, FileStreams, held
from feedgauge.streaming.state import StateTable

KPI_SCHEMA = columns(date=DATE, users=BIGINT, views=BIGINT, likes=BIGINT, ctr=DOUBLE)
FIRST_VISITS_SCHEMA = columns(user_id=BIGINT, date=DATE)
KPI_DELTAS_SCHEMA = columns(users=BIGINT, views=BIGINT, likes=BIGINT, date=DATE)

PROFILE_DAY_SCHEMA = columns(os=STRING, gender=INT, age=INT, event_date=DATE)

# Each row holds either the message counts from a user to a receiver or, if user_id is null, a profile's feed counts.
ACTIVITY_COUNTS_SCHEMA = columns(
    PROFILE_DAY_SCHEMA,
    **dict.fromkeys(("user_id", "receiver_id", *ACTIVITY_MEASURES), BIGINT),
)
USER_DELTAS_SCHEMA = columns(
    PROFILE_DAY_SCHEMA,
    **dict.fromkeys(("user_id", *SENT_MEASURES, *RECEIVED_MEASURES), BIGINT),
)
PROFILE_DELTAS_SCHEMA = columns(PROFILE_DAY_SCHEMA, **dict.fromkeys(MEASURES, BIGINT))


def kpi_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the feed KPI table, with one row per day."""
    return PartitionedTable(spark, f"{target}/kpis", KPI_SCHEMA, "date")


def start_feed_kpis(
    spark: SparkSession,
    feed: str,
    target: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the daily users, views, likes and CTR in ``kpi_table`` up to date."""
    first_visits = StateTable(
        spark, f"{target}/visits", FIRST_VISITS_SCHEMA, "date", EventTable
    )
    kpi_deltas = StateTable(
        spark,
        f"{target}/gains",
        KPI_DELTAS_SCHEMA,
        "date",
        summed=("users", *FEED_MEASURES),
    )

    def upsert_days(events: DataFrame, batch_id: int) -> None:
        with held(count_actions(with_date(events), ["user_id", "date"])) as counts:
            visitors = counts.where(col("user_id").isNotNull())
            stored_visits = first_visits.before(batch_id, distinct_days(counts, "date"))
            known_visitors = BatchKeys(visitors, "user_id", "date").touched(
                stored_visits
            )
            new_visitors, _ = first_visits.add(
                visitors.join(known_visitors, ["user_id", "date"], "left_anti"),
                batch_id,
            )
            by_date = new_visitors.unionByName(
                counts.drop("user_id"), allowMissingColumns=True
            ).groupBy("date")
            new, existing = kpi_deltas.add(
                by_date.agg(count("user_id").alias("users"), *totals(FEED_MEASURES)),
                batch_id,
            )
        kpis = (
            new.union(existing).groupBy("date").agg(*totals(("users", *FEED_MEASURES)))
        )
        kpi_table(spark, target).replace_partitions(kpis.withColumn("ctr", ctr()))

    streams = FileStreams(spark, target, interval, files_per_batch)
    return streams.start(
        streams.feed(feed).select("user_id", "time", "action"), upsert_days
    )


def _compute_deltas(
    aggregate: Callable[[DataFrame], DataFrame],
    new: DataFrame,
    existing: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Return signed rows that sum to the change in the message measures when ``new`` is added to ``existing``.

    The measures must be additive across ``group_keys`` groups, so that unaffected groups can be skipped.
    """
    affected = BatchKeys(new, *group_keys).touched(existing)
    retractions = aggregate(affected).withColumns(
        {name: -col(name) for name in (*SENT_MEASURES, *RECEIVED_MEASURES)}
    )
    return aggregate(new.union(affected)).unionByName(retractions)


def _aggregate_by_user(tallies: DataFrame) -> DataFrame:
    """Return sent counts per user and profile, plus received counts per user on rows with a null profile."""
    return engagement.sent_counts(tallies).unionByName(
        engagement.received_counts(tallies), allowMissingColumns=True
    )


def _aggregate_by_sender(user_gains: DataFrame) -> DataFrame:
    """Sum the per-user deltas into sent and received counts per sender, profile and day."""
    sent = (
        user_gains.where(col("messages_sent") > 0)
        .groupBy(*USER_PROFILE_DAY_KEY)
        .agg(*totals(SENT_MEASURES))
    )
    return engagement.join_sent_received(
        sent,
        user_gains.groupBy(*USER_DAY_KEY).agg(*totals(RECEIVED_MEASURES)),
        how="left",
    )


def start_daily_slices(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    table: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates the slice table at ``table``, correcting earlier days when late rows arrive."""
    activity_state = StateTable(
        spark,
        f"{target}/tallies",
        ACTIVITY_COUNTS_SCHEMA,
        "event_date",
        EventTable,
        ACTIVITY_MEASURES,
    )
    user_state = StateTable(
        spark,
        f"{target}/user-gains",
        USER_DELTAS_SCHEMA,
        "event_date",
        EventTable,
        (*SENT_MEASURES, *RECEIVED_MEASURES),
    )
    profile_state = StateTable(
        spark,
        f"{target}/profile-gains",
        PROFILE_DELTAS_SCHEMA,
        "event_date",
        summed=MEASURES,
    )
    slices = create_slice_table(spark, table)
    is_message = col("user_id").isNotNull()

    def upsert_days(events: DataFrame, batch_id: int) -> None:
        new, existing = activity_state.add(
            events.groupBy(*USER_PROFILE_DAY_KEY, "receiver_id").agg(
                *totals(ACTIVITY_MEASURES)
            ),
            batch_id,
        )
        user_deltas = _compute_deltas(
            _aggregate_by_user,
            new.where(is_message),
            existing.where(is_message),
            (*USER_DAY_KEY, "receiver_id"),
        )
        user_delta_dfs = user_state.add(
            user_deltas.groupBy(*USER_PROFILE_DAY_KEY).agg(
                *totals((*SENT_MEASURES, *RECEIVED_MEASURES))
            ),
            batch_id,
        )
        deltas = _compute_deltas(
            _aggregate_by_sender, *user_delta_dfs, USER_DAY_KEY
        ).unionByName(new.where(~is_message), allowMissingColumns=True)
        profile_deltas = (
            engagement.drop_unknown_profiles(deltas)
            .groupBy("event_date", *PROFILE_COLUMNS)
            .agg(*totals(MEASURES))
        )
        new_deltas, existing_deltas = profile_state.add(profile_deltas, batch_id)
        slices.replace_days(profile_slices(new_deltas.union(existing_deltas)))

    streams = FileStreams(spark, target, interval, files_per_batch)
    feed_counts = engagement.to_feed_counts(streams.feed(feed)).drop("user_id")
    message_counts = engagement.to_message_counts(streams.messages(messages))
    return streams.start(
        feed_counts.unionByName(message_counts, allowMissingColumns=True), upsert_days
    )
