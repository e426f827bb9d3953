"""Tests that each outbox message is delivered to its recipient once."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from feedgauge.jobs.delivery import (
    confirm_deliveries,
    deliver_pending,
    pending_texts,
    replay_deliveries,
)
from feedgauge.jobs.reports import send_feed_report
from feedgauge.plans.alerts_sql import OUTBOX_DELIVERY_SQL
from feedgauge.sources.ledger import DeliveryLedger
from feedgauge.sources.outbox import Outbox
from tests.support import (
    assert_same_rows,
    failing_write,
    log_paths,
    overtaken_by,
    run_sql,
    sorted_tuples,
)

NOW = datetime(2022, 11, 17, 12)


@pytest.fixture
def places(tmp_path):
    return f"{tmp_path}/outbox", f"{tmp_path}/ledger"


def test_only_undelivered_messages_are_pending_after_rerun(spark, four_users, places):
    received = []

    def queue_report(day):
        send_feed_report(
            spark, log_paths(four_users)[0], places[0], date(2022, 11, day)
        )

    def send_once_then_fail(message):
        if received:
            raise ConnectionError("the chat is down")
        received.append(message)

    for day in (16, 15, 18):
        queue_report(day)
    with pytest.raises(ConnectionError):
        deliver_pending(spark, *places, send_once_then_fail, NOW, run_id=1)
    queue_report(15)
    assert [message.ts.day for message in pending_texts(spark, *places).collect()] == [
        16,
        18,
    ]
    for run_id in (2, 3):
        deliver_pending(spark, *places, received.append, NOW, run_id)
    assert [message.ts.day for message in received] == [15, 16]
    entries = sorted_tuples(
        DeliveryLedger(spark, places[1]).read(),
        "delivered_by",
        "message_id",
        "delivered_at",
    )
    assert entries == [
        (1, received[0].message_id, NOW),
        (2, received[1].message_id, NOW),
    ]


def test_concurrent_confirmations_record_delivery_once(spark, four_users, places):
    send_feed_report(spark, log_paths(four_users)[0], places[0], date(2022, 11, 15))
    message_ids = [
        pending_texts(spark, *places).first().message_id,
        "not in the outbox",
    ]
    with overtaken_by(
        lambda: confirm_deliveries(spark, *places, message_ids, NOW, run_id=7)
    ):
        assert sorted_tuples(
            confirm_deliveries(spark, *places, message_ids, NOW, run_id=5),
            "delivered_by",
        ) == [(7,)]
    assert pending_texts(spark, *places).isEmpty()


def test_replaying_extended_history_keeps_ids_stable_without_duplicates(
    spark, awkward, places, tmp_path
):
    def replay(job_runs_path):
        return replay_deliveries(spark, job_runs_path, *log_paths(awkward), *places)

    runs_before_recovery_sql = """
        SELECT * FROM job_runs WHERE started_at < (SELECT min(started_at) FROM job_runs WHERE run_id IN (
            SELECT delivered_by FROM ({}) WHERE delivered_by <> queued_by))"""
    pq.write_table(
        run_sql(awkward, runs_before_recovery_sql.format(OUTBOX_DELIVERY_SQL)),
        tmp_path / "so-far.parquet",
    )
    partial_replay_df = replay(f"{tmp_path}/so-far.parquet")
    undelivered_ids = sorted_tuples(
        partial_replay_df.where("delivered_by IS NULL"), "message_id"
    )
    assert (
        undelivered_ids
        and sorted_tuples(pending_texts(spark, *places), "message_id")
        == undelivered_ids
    )

    with failing_write(1, after_writing=False):
        replay(f"{awkward}/job_runs.parquet")
    full_replay_df = replay(f"{awkward}/job_runs.parquet")
    assert_same_rows(full_replay_df, run_sql(awkward, OUTBOX_DELIVERY_SQL))
    stored_df = Outbox(spark, places[0]).texts.read()
    delivered_df = full_replay_df.where("delivered_by IS NOT NULL")
    assert sorted_tuples(stored_df, "message_id", "recipient") == sorted_tuples(
        full_replay_df, "message_id", "recipient"
    )
    assert sorted_tuples(
        DeliveryLedger(spark, places[1]).read(), "message_id"
    ) == sorted_tuples(delivered_df, "message_id")
