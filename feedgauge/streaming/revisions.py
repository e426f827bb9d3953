"""Revise the six bucket metrics when rows arrive after their bucket has closed, with no limit on lateness.

A row takes effect at the end of the 15-minute interval in which it was received, and a user is counted from their
earliest row in the bucket. A micro-batch stores deltas per bucket and revision time, and a revision is the running
total of those deltas. The totals do not depend on the order in which files land, so one log may lag the other by any
length of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    greatest,
    lit,
    stack,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.clock import (
    BUCKET_MINUTES,
    bucket_end,
    event_day,
    minutes_interval,
)
from feedgauge.functions.measures import ctr, totals
from feedgauge.operators.buckets import METRICS
from feedgauge.operators.calendar import distinct_days
from feedgauge.operators.events import (
    ROW_COUNTS,
    activity_rows,
    with_time_bucket,
    in_both_logs,
)
from feedgauge.sources.outbox import DEFAULT_CHAT, Outbox, recipient
from feedgauge.sources.schemas import BIGINT, BOOLEAN, DATE, TIMESTAMP, columns
from feedgauge.sources.tables import EventTable, PartitionedTable
from feedgauge.streaming.buckets import BUCKET_METRICS_SCHEMA, LATENESS_MINUTES
from feedgauge.streaming.runtime import BatchKeys, FileStreams, held
from feedgauge.streaming.state import StateTable

REVISION = "bucket_revision"
REVISION_MESSAGE_TEMPLATE = "Revision of %s\nLate rows: %d\nRevised buckets: %d"

VISITOR_KEY = ("ts", "in_feed", "user_id")
DELTA_COLUMNS = (*ROW_COUNTS, "feed_users", "message_users")

# A visitor gets another row only if an earlier arrival is found. ``replaces`` then holds the superseded ``revised_at``.
FIRST_VISITS_SCHEMA = columns(
    ts=TIMESTAMP,
    in_feed=BOOLEAN,
    user_id=BIGINT,
    revised_at=TIMESTAMP,
    replaces=TIMESTAMP,
    date=DATE,
)
DELTAS_SCHEMA = columns(
    ts=TIMESTAMP,
    revised_at=TIMESTAMP,
    **dict.fromkeys(DELTA_COLUMNS, BIGINT),
    date=DATE,
)
REVISIONS_SCHEMA = columns(
    columns(
        ts=TIMESTAMP,
        revised_at=TIMESTAMP,
        late_feed_rows=BIGINT,
        late_message_rows=BIGINT,
    ),
    BUCKET_METRICS_SCHEMA[1:],
    date=DATE,
)


def revision_table(spark: SparkSession, table: str) -> PartitionedTable:
    """Return the revision table: one row per bucket ``ts`` and ``revised_at``, partitioned by the bucket's ``date``."""
    return PartitionedTable(spark, table, REVISIONS_SCHEMA, "date")


def _bucket_close_time() -> Column:
    return col("ts") + minutes_interval(BUCKET_MINUTES + LATENESS_MINUTES)


def _is_late() -> Column:
    return col("revised_at") > _bucket_close_time()


def _count_by_visitor(events: DataFrame) -> DataFrame:
    """Count rows per visitor and ``revised_at``. For on-time rows, ``revised_at`` is the bucket's close time."""
    bucketed = with_time_bucket(events).withColumn(
        "revised_at", bucket_end("received_at")
    )
    keys = {
        "revised_at": greatest("revised_at", _bucket_close_time()),
        "in_feed": col("feed_rows") > 0,
    }
    counts = (
        bucketed.withColumns(keys)
        .groupBy(*VISITOR_KEY, "revised_at")
        .agg(*totals(ROW_COUNTS))
    )
    return counts.withColumn("date", event_day("ts"))


def _find_first_visit_updates(
    visitor_counts: DataFrame, stored_visits: DataFrame
) -> DataFrame:
    """Return the visitors who are new to their bucket or whose first visit is earlier than the stored one."""
    visits = visitor_counts.where(col("user_id").isNotNull())
    existing = (
        BatchKeys(visits, *VISITOR_KEY)
        .touched(stored_visits)
        .groupBy(*VISITOR_KEY)
        .agg(F.min("revised_at").alias("replaces"))
    )
    first_visits = visits.groupBy(*VISITOR_KEY).agg(
        F.min("revised_at").alias("revised_at"), F.min("date").alias("date")
    )
    return first_visits.join(existing, list(VISITOR_KEY), "left").where(
        ~(col("replaces") <= col("revised_at")).eqNullSafe(True)
    )


def _compute_deltas(visitor_counts: DataFrame, visit_updates: DataFrame) -> DataFrame:
    """Compute deltas per bucket and ``revised_at``. A superseded first visit is retracted at its old revision time."""
    signed_changes = stack(
        lit(2), col("revised_at"), lit(1), col("replaces"), lit(-1)
    ).alias("revised_at", "sign")
    sign, in_feed = col("sign"), col("in_feed")
    user_deltas = visit_updates.select(
        "ts", "date", in_feed, signed_changes
    ).withColumns(
        {"feed_users": when(in_feed, sign), "message_users": when(~in_feed, sign)}
    )
    combined = visitor_counts.unionByName(
        user_deltas.where(col("revised_at").isNotNull()), allowMissingColumns=True
    )
    return combined.groupBy("ts", "revised_at", "date").agg(*totals(DELTA_COLUMNS))


def _build_revisions(deltas: DataFrame) -> DataFrame:
    """Build revisions from each bucket's full delta history. Metrics are null until both logs have a row."""
    running_window = Window.partitionBy("ts").orderBy("revised_at")
    return (
        deltas.groupBy("ts", "revised_at", "date")
        .agg(*totals(DELTA_COLUMNS))
        .withColumns(
            {"late_feed_rows": col("feed_rows"), "late_message_rows": col("messages")}
        )
        .withColumns({name: F.sum(name).over(running_window) for name in DELTA_COLUMNS})
        .withColumn("ctr", ctr())
        .withColumns({name: when(in_both_logs(), col(name)) for name in METRICS})
        .where(_is_late())
    )


def _build_notifications(late_deltas: DataFrame) -> DataFrame:
    row_count = col("feed_rows") + col("messages")
    text = format_string(
        REVISION_MESSAGE_TEMPLATE,
        col("revised_at").cast("string"),
        F.sum(row_count),
        count_distinct("ts"),
    )
    return late_deltas.groupBy("revised_at").agg(text.alias("message"))


def start_bucket_revisions(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    table: str,
    outbox: str,
    chat: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    fallback_chat: str = DEFAULT_CHAT,
) -> StreamingQuery:
    """Stream late-row revisions to ``table``, with one outbox notification per 15-minute revision interval."""
    first_visits = StateTable(
        spark, f"{target}/visits", FIRST_VISITS_SCHEMA, "date", EventTable
    )
    deltas_by_bucket = StateTable(
        spark, f"{target}/gains-by-bucket", DELTAS_SCHEMA, "date", summed=DELTA_COLUMNS
    )
    deltas_by_arrival = StateTable(
        spark, f"{target}/gains-by-arrival", DELTAS_SCHEMA, "date", summed=DELTA_COLUMNS
    )
    outbox_sink = Outbox(spark, outbox)
    revised_at = col("revised_at")

    def upsert_revisions(events: DataFrame, batch_id: int) -> None:
        with held(_count_by_visitor(events)) as visitor_counts:
            stored_visits = first_visits.before(
                batch_id, distinct_days(visitor_counts, "date")
            )
            visit_updates, _ = first_visits.add(
                _find_first_visit_updates(visitor_counts, stored_visits), batch_id
            )
            new, existing = deltas_by_bucket.add(
                _compute_deltas(visitor_counts, visit_updates), batch_id
            )
        revision_table(spark, table).replace_partitions(
            _build_revisions(new.union(existing))
        )
        new, existing = deltas_by_arrival.add(
            new.where(_is_late()).withColumn("date", event_day(revised_at)), batch_id
        )
        notifications = _build_notifications(new.union(existing)).withColumn(
            "recipient", recipient(chat, fallback_chat)
        )
        outbox_sink.write_texts(
            REVISION, event_day(revised_at), notifications, ts=revised_at
        )

    streams = FileStreams(spark, target, interval, files_per_batch)
    events = activity_rows(streams.feed(feed), streams.messages(messages))
    return streams.start(
        events.select("user_id", "time", "received_at", *ROW_COUNTS), upsert_revisions
    )
