"""Test the activation funnel on event sequences small enough to verify by hand."""

from datetime import timedelta

import pytest

from feedgauge import cluster
from feedgauge.operators import funnel
from feedgauge.operators.funnel import activation_funnel
from feedgauge.plans.behaviour_sql import ACTIVATION_FUNNEL_SQL
from feedgauge.plans.inputs import DataFolder
from tests.support import (
    NOON,
    assert_same_rows,
    make_feed_df,
    feed_row,
    make_message_df,
    message_row,
    run_sql,
    sorted_tuples,
)

WEEK_SECONDS = 168 * 3600


def after(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.mark.parametrize("broadcast_rows", [cluster.BROADCAST_ROWS, 0])
def test_counts_only_ordered_steps_within_conversion_window(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", broadcast_rows)
    view_like_offsets = {
        1: (0, 0),
        2: (0, 10),
        3: (5, 0),
        4: (0, WEEK_SECONDS),
        5: (0, WEEK_SECONDS - 2),
    }
    feed_rows = [
        feed_row(user_id, action, after(seconds))
        for user_id, offsets in view_like_offsets.items()
        for action, seconds in zip(("view", "like"), offsets)
    ]
    second_reply_counts = [(1, 3, 0), (3, 1, 0), (3, 1, 30)]
    reply_to_early_message = [
        (2, 3, 9),
        (2, 2, 10),
        (2, None, 11),
        (2, 4, 21),
        (3, 2, 40),
        (2, 2, 41),
    ]
    reply_outside_window = [
        (5, 4, WEEK_SECONDS - 1),
        (4, 5, WEEK_SECONDS),
        (None, 5, WEEK_SECONDS - 0.5),
    ]
    message_events = second_reply_counts + reply_to_early_message + reply_outside_window
    message_rows = [
        message_row(sender, receiver, after(seconds))
        for sender, receiver, seconds in message_events
    ]
    feed_rows.append(feed_row(9, time=None))
    assert sorted_tuples(
        activation_funnel(
            make_feed_df(spark, feed_rows * 2), make_message_df(spark, message_rows * 2)
        )
    ) == [
        (NOON.date(), 1, "view", 5, 5, 0),
        (NOON.date(), 2, "like", 5, 3, 10),
        (NOON.date(), 3, "message", 5, 3, 21),
        (NOON.date(), 4, "answer", 5, 1, 30),
    ]


def test_funnel_matches_sql_when_users_share_time_span(spark, monkeypatch, awkward):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(funnel, "SPANS", 7)
    assert_same_rows(
        activation_funnel(*DataFolder(spark, awkward).logs()),
        run_sql(awkward, ACTIVATION_FUNNEL_SQL),
    )
