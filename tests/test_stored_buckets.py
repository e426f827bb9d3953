"""Test that incremental polling with persisted time buckets matches a full log scan while reading far fewer rows."""

from datetime import datetime, timedelta
from unittest.mock import patch

from feedgauge.jobs import alerts
from feedgauge.operators.buckets import feed_buckets
from feedgauge.plans.alerts_sql import CURRENT_ALERTS_SQL
from feedgauge.plans.inputs import ALERT_RUN_TIME
from feedgauge.sources.schemas import FEED_LOG_SCHEMA
from tests.support import (
    assert_same_rows,
    failing_write,
    feed_row,
    message_row,
    minutes,
    run_sql,
    sorted_tuples,
    unreadable,
    write_rows,
)


def deliver_bucket_events(landing, *bucket_indices):
    feed = [
        feed_row(user_id, time=minutes(15 * index))
        for index in bucket_indices
        for user_id in (1, 2)
    ]
    return landing.deliver(
        feed, [message_row(1, 2, minutes(15 * index)) for index in bucket_indices]
    )


def series(spark, landing, now, stored=True):
    return alerts.get_recent_metrics(
        spark, landing.feed, landing.messages, now, landing.target if stored else None
    )


def test_second_poll_recomputes_only_affected_buckets(spark, landing):
    files = [deliver_bucket_events(landing, index, index + 1) for index in (0, 2, 4, 6)]
    series(spark, landing, minutes(107))
    late_rows = [
        feed_row(user_id, "like", minutes(46), received_at=minutes(119))
        for user_id in (2, 3)
    ]
    landing.deliver(
        [
            *late_rows,
            feed_row(1, time=None),
            feed_row(1, time=minutes(-5000)),
            feed_row(1, time=minutes(121)),
        ]
    )
    bucket_counts = []

    def spy_feed_buckets(events_df):
        bucket_counts.extend(
            sorted_tuples(events_df.groupBy("ts").count())
            if "ts" in events_df.columns
            else ()
        )
        return feed_buckets(events_df)

    with unreadable([*files[2], files[1][1]]), patch.object(
        alerts, "feed_buckets", spy_feed_buckets
    ):
        metrics = series(spark, landing, minutes(122)).toArrow()
    assert bucket_counts == [(minutes(45), 4), (minutes(105), 2)]
    assert_same_rows(metrics, series(spark, landing, minutes(122), stored=False))
    assert (minutes(45), "feed_users", 3) in sorted_tuples(metrics)
    with unreadable(file for file_pair in files[1:] for file in file_pair):
        assert_same_rows(series(spark, landing, minutes(130)), metrics)


def test_buckets_refresh_after_file_rewrite_deletion_and_clock_jump(spark, landing):
    files = [
        deliver_bucket_events(landing, *bucket_indices)
        for bucket_indices in ((0, 1), (1, 2), (3,), (96,))
    ]
    series(spark, landing, minutes(60))
    write_rows(files[1][0], [feed_row(9, time=minutes(15))], FEED_LOG_SCHEMA)
    files[2][1].unlink()
    for now in (minutes(60), minutes(2 * 1440)):
        assert_same_rows(
            series(spark, landing, now), series(spark, landing, now, stored=False)
        )


def test_incremental_alerts_match_full_scan_after_late_data_and_write_failure(
    spark, awkward, landing
):
    def poll(now):
        outbox = f"{landing.target}/outbox"
        state = f"{landing.target}/state"
        return alerts.check_alerts(
            spark, landing.feed, landing.messages, outbox, now, state=state
        )

    first_poll_time = ALERT_RUN_TIME - timedelta(hours=9)
    landing.deliver_part(awkward, datetime.min, first_poll_time)
    poll(first_poll_time)
    landing.deliver_part(awkward, first_poll_time, datetime.max)
    with failing_write(2, after_writing=False):
        poll(ALERT_RUN_TIME)
    assert_same_rows(poll(ALERT_RUN_TIME), run_sql(awkward, CURRENT_ALERTS_SQL))
