"""Test edge cases in sessionization and message reply times."""

from datetime import date, timedelta

import pytest

from feedgauge import cluster
from feedgauge.operators.sessions import message_reply_times, user_sessions
from feedgauge.plans.behaviour_sql import USER_SESSIONS_SQL
from feedgauge.sources.readers import scan_logs
from tests.support import (
    NOON,
    assert_same_rows,
    make_feed_df,
    feed_row,
    log_paths,
    make_message_df,
    message_row,
    minutes,
    run_sql,
    track_shuffled_rows,
    sorted_tuples,
    write_dataset,
)


def test_gap_equal_to_timeout_continues_session_across_midnight(spark):
    times = [NOON + timedelta(minutes=30 * step) for step in range(30)]
    after_timeout = times[-1] + timedelta(minutes=30, microseconds=1)
    feed = [
        feed_row(1, time=time, post_id=step % 4 or None)
        for step, time in enumerate(times)
        if step != 3
    ]
    messages = [
        message_row(1, 2, time) for time in (times[3], after_timeout, after_timeout)
    ]
    assert sorted(
        sorted_tuples(
            user_sessions(make_feed_df(spark, feed), make_message_df(spark, messages))
        )
    ) == [
        (1, NOON, times[-1], "both", 29, 0, 1, 3),
        (1, after_timeout, after_timeout, "messages", 0, 0, 2, 0),
    ]


@pytest.mark.parametrize(
    "task_rows", [cluster.TASK_ROWS, 2], ids=["ordinary", "crowded"]
)
def test_edge_case_rows_give_same_sessions_for_regular_and_skewed_users(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(cluster, "TASK_ROWS", task_rows)
    after_timeout = minutes(90) + timedelta.resolution
    feed = [
        feed_row(None),
        feed_row(0, time=None),
        feed_row(0),
        feed_row(0),
        feed_row(0, post_id=None),
    ]
    feed += [feed_row(0, action, post_id=2) for action in ("like", "View", "", None)]
    feed += [
        feed_row(0, time=minutes(60)),
        feed_row(0, time=after_timeout),
        feed_row(1, post_id=None),
    ]
    messages = [
        message_row(0, None, minutes(30)),
        message_row(2, 0),
        message_row(None, 0),
        message_row(2, 0, None),
    ]
    assert sorted(
        sorted_tuples(
            user_sessions(make_feed_df(spark, feed), make_message_df(spark, messages))
        )
    ) == [
        (0, NOON, minutes(60), "both", 4, 1, 1, 1),
        (0, after_timeout, after_timeout, "feed", 1, 0, 0, 1),
        (1, NOON, NOON, "feed", 1, 0, 0, 0),
        (2, NOON, NOON, "messages", 0, 0, 1, 0),
    ]
    assert (
        user_sessions(make_feed_df(spark, []), make_message_df(spark, [])).count() == 0
    )


def test_events_are_shuffled_once_and_hot_keys_are_preaggregated(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(cluster, "TASK_ROWS", 9000)
    feed = [
        feed_row(user_id, time=minutes(step**2), post_id=step % 7)
        for user_id in range(1, 101)
        for step in range(40)
    ]
    hot_key_rows = [
        feed_row(0, time=minutes(step / 100), post_id=step % 5) for step in range(6000)
    ]
    data_dir = write_dataset(tmp_path, feed_actions=feed + hot_key_rows)
    with track_shuffled_rows(spark) as shuffle_row_counts:
        sessions = user_sessions(*scan_logs(spark, *log_paths(data_dir))).toArrow()
    assert_same_rows(sessions, run_sql(data_dir, USER_SESSIONS_SQL))
    assert len(feed) < sum(shuffle_row_counts) < len(feed) + 200


def test_reply_must_be_strictly_later_and_within_one_day(spark):
    day = timedelta(1)
    messages = [
        (1, 2, NOON),
        (1, 2, NOON),
        (2, 1, NOON),
        (2, 1, NOON + day),
        (5, 5, NOON),
    ]
    messages += [
        (3, 4, NOON),
        (4, 3, NOON + day + timedelta.resolution),
        (3, 4, NOON + day + timedelta(seconds=2)),
    ]
    assert sorted_tuples(
        message_reply_times(
            make_message_df(spark, [message_row(*row) for row in messages])
        )
    ) == [
        (date(2022, 11, 14), 3, 1, 1 / 3, 86_400, 86_400),
        (date(2022, 11, 15), 3, 1, 1 / 3, 1, 1),
    ]
