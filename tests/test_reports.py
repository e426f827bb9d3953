from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from feedgauge.jobs.reports import (
    rebuild_report_outbox,
    send_app_report,
    send_feed_report,
)
from feedgauge.operators.activity import daily_feed_kpis
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.readers import scan_feed_actions
from tests.support import (
    NOON,
    feed_row,
    log_paths,
    message_row,
    records,
    sorted_tuples,
    write_dataset,
)

RUN_DATE = date(2022, 11, 16)


@pytest.mark.parametrize(
    ("chat", "recipient"),
    [(None, "chat-default"), ("", "chat-default"), ("team", "team")],
)
def test_feed_report_is_idempotent_and_resolves_recipient(
    spark, four_users, tmp_path, chat, recipient
):
    for _ in range(2):
        send_feed_report(spark, log_paths(four_users)[0], str(tmp_path), RUN_DATE, chat)
    outbox = Outbox(spark, str(tmp_path))
    text = (
        "Feed report for 2022-11-14\nActive users: 3\nViews: 4\nLikes: 1\nCTR: 0.2500"
    )
    due_at = datetime(2022, 11, 16, 11)
    metadata = (
        "feed_report",
        due_at,
        sha256(f"feed_report\nfeed_report\n{due_at}\n{recipient}".encode()).hexdigest(),
    )
    assert sorted_tuples(outbox.texts.read()) == [
        ("feed_report", "20221116T110000", recipient, text, *metadata)
    ]
    assert sorted_tuples(outbox.charts.read(), "series", "value") == [
        ("ctr", 0.25),
        ("likes", 1),
        ("users", 3),
        ("views", 4),
    ]
    assert set(sorted_tuples(outbox.charts.read(), "ts")) == {(datetime(2022, 11, 14),)}


def test_app_report_counts_user_id_zero_and_shares_outbox(spark, four_users, tmp_path):
    send_feed_report(spark, log_paths(four_users)[0], str(tmp_path), RUN_DATE)
    for _ in range(2):
        (report,) = records(
            send_app_report(spark, *log_paths(four_users), str(tmp_path), RUN_DATE)
        )
    assert (report["users_total"], report["users_reported"]) == (4, 3)
    assert (
        report["message"]
        == "App report for 2022-11-14\nActive users: 4\nViews: 4\nLikes: 1\nMessages: 5"
    )
    outbox = Outbox(spark, str(tmp_path))
    assert sorted_tuples(outbox.texts.read(), "kind") == [
        ("app_report",),
        ("feed_report",),
    ]
    assert sorted_tuples(
        outbox.charts.read_partitions(["app_report"]), "chart", "series", "value"
    ) == [
        ("activity", "likes", 1),
        ("activity", "messages", 5),
        ("activity", "views", 4),
        ("both_services", "both", 1),
        ("single_service", "feed", 2),
        ("single_service", "messages", 1),
    ]


def test_app_report_activity_is_null_when_day_has_only_feed_events(spark, tmp_path):
    earlier_messages = [
        message_row(user_id, 1, NOON - timedelta(1)) for user_id in (5, 6)
    ]
    data_dir = write_dataset(
        tmp_path / "data", feed_actions=[feed_row(1)], message_actions=earlier_messages
    )
    (report,) = records(
        send_app_report(spark, *log_paths(data_dir), str(tmp_path / "outbox"), RUN_DATE)
    )
    assert (report["users_total"], report["users_reported"], report["views"]) == (
        1,
        3,
        None,
    )
    assert "Views: n/a" in report["message"]


def test_outbox_rebuild_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        sent_df = rebuild_report_outbox(
            spark, f"{awkward}/job_runs.parquet", log_paths(awkward)[0], str(tmp_path)
        )
    stored_df = Outbox(spark, str(tmp_path)).texts.read()
    assert sorted_tuples(stored_df, "recipient", "message") == sorted_tuples(
        sent_df, "recipient", "message"
    )
    assert len(set(sorted_tuples(stored_df, "run"))) == sent_df.count() > 20


def test_outbox_rebuild_overwrites_daily_report_for_same_run(spark, tmp_path):
    due_at = datetime(2022, 11, 16, 11)
    runs = [(1, "feed_report", due_at, 1, due_at + timedelta(minutes=1), "success", "")]
    data_dir = write_dataset(
        tmp_path / "data", feed_actions=[feed_row(1)], job_runs=runs
    )
    outbox = str(tmp_path / "outbox")
    send_feed_report(
        spark, log_paths(data_dir)[0], outbox, RUN_DATE, fallback_chat="morning"
    )
    assert sorted_tuples(Outbox(spark, outbox).texts.read(), "recipient") == [
        ("morning",)
    ]
    rebuild_report_outbox(
        spark,
        f"{data_dir}/job_runs.parquet",
        log_paths(data_dir)[0],
        outbox,
        fallback_chat="archive",
    )
    assert sorted_tuples(Outbox(spark, outbox).texts.read(), "recipient") == [
        ("archive",)
    ]


def test_approximate_daily_user_counts_are_within_tolerance(spark, sample):
    feed_df = scan_feed_actions(spark, log_paths(sample)[0])
    exact, estimated = (
        dict(sorted_tuples(daily_feed_kpis(feed_df, approx), "date", "users"))
        for approx in (False, True)
    )
    assert estimated == pytest.approx(exact, rel=0.03)
