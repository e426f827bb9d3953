"""Tests that each bucket is emitted exactly once with all its rows, regardless of batching or stream restarts."""

import time
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedgauge.operators.events import with_feed_row_counts
from feedgauge.plans import streams_sql
from feedgauge.sources.outbox import Outbox
from feedgauge.streaming import alerts, buckets
from tests.support import (
    NOON,
    assert_same_rows,
    failing_write,
    feed_row,
    message_row,
    minutes,
    run_sql,
    track_shuffled_rows,
    sorted_tuples,
    unreadable,
    write_dataset,
)


def test_streamed_buckets_and_alerts_match_reference_sql(spark, awkward, landing):
    outbox_path = f"{landing.target}/outbox"

    def start_stream():
        return alerts.start_alerts(
            spark,
            landing.feed,
            landing.messages,
            landing.target,
            outbox_path,
            chat="on-call",
        )

    landing.replay(awkward, start_stream, stops=(1, 3, 2, 3))
    closed_df = buckets.bucket_table(spark, landing.target).read()
    assert_same_rows(
        closed_df.drop("batch_id"),
        run_sql(awkward, streams_sql.STREAM_BUCKET_METRICS_SQL),
    )
    expected = run_sql(awkward, streams_sql.STREAM_ALERTS_SQL)
    assert_same_rows(
        alerts.open_alert_table(spark, landing.target).read().drop("batch_id"), expected
    )
    texts = sorted_tuples(
        Outbox(spark, outbox_path).texts.read(), "recipient", "message"
    )
    headlines = [
        ("on-call", f"Metric {metric} at {ts}")
        for metric, ts in sorted_tuples(expected, "metric", "ts")
    ]
    assert sorted((chat, text.partition("\n")[0]) for chat, text in texts) == sorted(
        headlines
    )


def test_only_ingestion_time_closes_buckets(spark, landing):
    def ingest_and_read_buckets(**rows):
        landing.deliver(**rows)
        buckets.start_bucket_metrics(
            spark, landing.feed, landing.messages, landing.target
        ).awaitTermination()
        return sorted_tuples(
            buckets.bucket_table(spark, landing.target).read(),
            "ts",
            "feed_users",
            "views",
            "messages",
        )

    future_dated_row = feed_row(9, time=minutes(600), received_at=minutes(2))
    assert (
        ingest_and_read_buckets(
            feed=[feed_row(1), future_dated_row], messages=[message_row(1, 2)]
        )
        == []
    )
    on_time_rows = [
        feed_row(user, received_at=minutes(30) - timedelta.resolution)
        for user in (1, 2)
    ]
    assert ingest_and_read_buckets(feed=on_time_rows) == []
    null_time_row = message_row(1, 2, time=None, received_at=minutes(30))
    assert ingest_and_read_buckets(messages=[null_time_row]) == [(NOON, 2, 3, 1)]
    assert ingest_and_read_buckets(feed=[feed_row(3, received_at=minutes(30))]) == [
        (NOON, 2, 3, 1)
    ]


def read_closed_bucket_counts(spark, landing):
    return sorted(
        sorted_tuples(
            buckets.bucket_table(spark, landing.target).read(),
            "ts",
            "views",
            "messages",
        )
    )


@pytest.mark.parametrize("files", [None, 1, 1000])
def test_batch_size_does_not_affect_results_when_logs_end_at_different_times(
    spark, landing, files
):
    landing.deliver(
        messages=[message_row(1, 2, minutes(15 * step)) for step in range(8)]
    )
    for step in range(4):
        landing.deliver(feed=[feed_row(1, time=minutes(15 * step))])
    query = buckets.start_bucket_metrics(
        spark, landing.feed, landing.messages, landing.target, files_per_batch=files
    )
    query.awaitTermination()
    assert read_closed_bucket_counts(spark, landing) == [
        (minutes(15 * step), 1, 1) for step in range(4)
    ]


def test_running_stream_waits_for_lagging_source(spark, landing):
    landing.deliver(
        [feed_row(1)], [message_row(1, 2, minutes(15 * step)) for step in range(8)]
    )
    query = buckets.start_bucket_metrics(
        spark, landing.feed, landing.messages, landing.target, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        landing.deliver([feed_row(1, time=minutes(15 * step)) for step in range(1, 8)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_closed_bucket_counts(spark, landing) == [
        (minutes(15 * step), 1, 1) for step in range(6)
    ]


@pytest.mark.parametrize(
    ("delay", "closed", "missed"),
    [("0 seconds", [0], [1, 2, 3, 4, 5]), ("1 hour", [0], [1])],
)
def test_rows_landing_after_bucket_close_go_to_missed_table(
    spark, landing, delay, closed, missed
):
    deliveries = [
        ([feed_row(1)], [message_row(1, 2, minutes(15 * step)) for step in range(8)])
    ]
    deliveries.append(
        ([feed_row(1, time=minutes(15 * step)) for step in range(1, 8)], [])
    )
    for logs in deliveries:
        landing.deliver(*logs)
        buckets.start_bucket_metrics(
            spark, landing.feed, landing.messages, landing.target, landing_delay=delay
        )
    assert read_closed_bucket_counts(spark, landing) == [
        (minutes(15 * step), 1, 1) for step in closed
    ]
    missed_rows = sorted_tuples(
        buckets.missed_table(spark, landing.target).read(), "ts", "user_id", "views"
    )
    assert sorted(missed_rows) == [(minutes(15 * step), 1, 1) for step in missed]


def test_wait_for_both_waits_for_lagging_source_and_keeps_progress_across_runs(
    spark, landing
):
    deliveries = [
        ([feed_row(1)], [message_row(1, 2, minutes(15 * step)) for step in range(8)])
    ]
    deliveries.append(
        ([feed_row(1, time=minutes(15 * step)) for step in range(1, 12)], [])
    )
    for logs in deliveries:
        landing.deliver(*logs)
        buckets.start_bucket_metrics(
            spark, landing.feed, landing.messages, landing.target, wait_for_both=True
        )
    assert read_closed_bucket_counts(spark, landing) == [
        (minutes(15 * step), 1, 1) for step in range(6)
    ]
    assert buckets.missed_rows(spark, landing.target).isEmpty()


def deliver_visits(landing, steps, users=(1, 2, 3)):
    visits = [(user, minutes(15 * step)) for step in steps for user in users]
    landing.deliver(
        [feed_row(user, time=ts) for user, ts in visits],
        [message_row(user, 9, ts) for user, ts in visits],
    )


@pytest.mark.parametrize(
    ("write", "after_writing"), [(2, False), (2, True), (3, True), (4, True)]
)
def test_backlog_is_counted_once_when_files_land_before_restart(
    spark, landing, write, after_writing
):
    deliver_visits(landing, range(6))
    with failing_write(write, after_writing):
        buckets.start_bucket_metrics(
            spark, landing.feed, landing.messages, landing.target
        )
    deliver_visits(landing, range(6, 12))
    buckets.start_bucket_metrics(spark, landing.feed, landing.messages, landing.target)
    assert read_closed_bucket_counts(spark, landing) == [
        (minutes(15 * step), 3, 3) for step in range(10)
    ]


def test_backlog_is_preaggregated_and_users_are_deduplicated_across_runs(
    spark, landing
):
    def deliver_and_run(**rows):
        landing.deliver(**rows)
        buckets.start_bucket_metrics(
            spark, landing.feed, landing.messages, landing.target, wait_for_both=True
        )

    deliver_and_run(
        feed=[
            feed_row(user, time=minutes(15 * step))
            for step in range(4)
            for user in (1, 2, None)
        ]
        * 50
    )
    backlog_df = spark.read.parquet(f"{landing.target}/backlog/*").where("is_backlog")
    assert sorted_tuples(backlog_df, "views") == [(50,)] * 6
    messages = [message_row(1, 2, minutes(15 * step)) for step in range(4)]
    deliver_and_run(feed=[feed_row(2), feed_row(3)], messages=messages)
    closed_buckets = sorted_tuples(
        buckets.bucket_table(spark, landing.target).read(),
        "ts",
        "feed_users",
        "views",
        "message_users",
    )
    assert closed_buckets == [(NOON, 3, 152, 1), (minutes(15), 2, 150, 1)]


def test_only_buckets_with_possible_duplicate_users_are_reshuffled(spark):
    def make_visits_df(bucket, num_users, **extra_cols):
        counts = {
            "bucket": bucket,
            "feed_rows": 1,
            "views": 1,
            "likes": 0,
            "messages": 0,
        } | extra_cols
        return spark.range(num_users).selectExpr(
            "id AS user_id", *(f"bigint({n}) AS {name}" for name, n in counts.items())
        )

    single_batch_df = make_visits_df(0, 5000, batch_id=0)
    multi_batch_df = make_visits_df(1, 2, batch_id=0).union(
        make_visits_df(1, 3, batch_id=1)
    )
    unaggregated_df = make_visits_df(2, 2, batch_id="NULL").union(
        make_visits_df(2, 2, batch_id="NULL")
    )
    backlog_df = (
        single_batch_df.union(multi_batch_df)
        .union(unaggregated_df)
        .union(make_visits_df(3, 4, batch_id=1))
    )
    with track_shuffled_rows(spark) as shuffled_rows:
        merged_df = buckets._merge_user_counts(backlog_df, closed=make_visits_df(3, 2))
        bucket_totals = sorted_tuples(
            merged_df.groupBy("bucket").agg(count("user_id"), F.sum("views"))
        )
    assert bucket_totals == [(0, 5000, 5000), (1, 3, 5), (2, 2, 4), (3, 4, 6)]
    assert sum(shuffled_rows) < 100


@pytest.mark.parametrize("lateness", [-5, 0, 15, 20])
def test_row_received_at_bucket_close_time_is_late(spark, landing, lateness):
    close_time = minutes(15 + lateness)
    rows = [
        feed_row(1, received_at=close_time - timedelta.resolution),
        feed_row(2, received_at=close_time),
    ]
    landing.deliver([*rows, feed_row(3, time=None, received_at=NOON)])
    arrivals_df = buckets.BucketClosePolicy(lateness).arrivals(
        with_feed_row_counts(spark.read.parquet(landing.feed))
    )
    assert sorted_tuples(arrivals_df, "user_id", "ts") == [
        (1, NOON),
        (2, None),
        (3, None),
    ]


def test_alerts_use_bounded_ring_buffer_that_is_idempotent_on_retry(
    spark, landing, tmp_path
):
    outbox_path = f"{landing.target}/outbox"
    feed = []
    messages = []

    def deliver_and_run(steps):
        offsets = len(feed), len(messages)
        for step in steps:
            views = {250: 13, 251: 16, 252: 19}.get(step, 10 + step % 2)
            feed.extend(
                feed_row(user, time=minutes(15 * step)) for user in range(views)
            )
            messages.append(message_row(1, 2, minutes(15 * step)))
        landing.deliver(feed[offsets[0] :], messages[offsets[1] :])
        alerts.start_alerts(
            spark, landing.feed, landing.messages, landing.target, outbox_path
        )

    def push_and_fail(ring_buffer, *args, original_push=alerts.MetricRingBuffer.push):
        original_push(ring_buffer, *args)
        raise RuntimeError("stopped on purpose")

    deliver_and_run(range(240))
    with unreadable(tmp_path.glob("target/buckets/*/*.parquet")):
        with patch.object(
            alerts.MetricRingBuffer, "push", push_and_fail
        ), pytest.raises(Exception, match="on purpose"):
            deliver_and_run(range(240, 260))
        deliver_and_run([])
    full_dataset_dir = write_dataset(
        tmp_path / "whole", feed_actions=feed, message_actions=messages
    )
    expected = run_sql(full_dataset_dir, streams_sql.STREAM_ALERTS_SQL)
    assert ("seasonal",) in sorted_tuples(expected, "detector")
    assert_same_rows(
        alerts.open_alert_table(spark, landing.target).read().drop("batch_id"), expected
    )
    assert sorted_tuples(
        Outbox(spark, outbox_path).texts.read(), "subject", "ts"
    ) == sorted_tuples(expected, "metric", "ts")
    assert sorted_tuples(
        spark.read.parquet(f"{landing.target}/recent").groupBy("slot").count()
    ) == [(0, 98), (1, 98)]


def test_missed_rows_trigger_notification_even_when_closed_buckets_were_empty(
    spark, landing
):
    outbox_path = f"{landing.target}/outbox"
    delayed_rows = [feed_row(user, time=minutes(15 * user)) for user in (1, 5, 6)]
    for logs in ([feed_row(1, time=minutes(105))], []), (
        delayed_rows,
        [message_row(1, 2, minutes(15))],
    ):
        landing.deliver(*logs)
        alerts.start_alerts(
            spark,
            landing.feed,
            landing.messages,
            landing.target,
            outbox_path,
            chat="on-call",
        )
    assert sorted_tuples(buckets.missed_rows(spark, landing.target)) == [
        (minutes(15), 1, 1, 0, 1),
        (minutes(75), 1, 1, 0, 0),
    ]
    expected_text = alerts.MISSED_ROWS_TEMPLATE % (3, minutes(15), minutes(75))
    assert sorted_tuples(
        Outbox(spark, outbox_path).texts.read(), "recipient", "message"
    ) == [("on-call", expected_text)]
