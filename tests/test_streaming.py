"""Test that final streaming results match batch results regardless of micro-batch boundaries or interruptions."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from feedgauge import cluster
from feedgauge.functions.clock import DateRange
from feedgauge.plans import streams_sql
from feedgauge.sources.readers import scan_message_actions
from feedgauge.sources.schemas import (
    EXPERIMENTS_SCHEMA,
    MESSAGE_EVENT_SCHEMA,
    SchemaMismatchError,
)
from feedgauge.sources.slice_table import SliceTable
from feedgauge.streaming import attribution, daily, dedup
from tests.support import (
    NOON,
    assert_same_rows,
    feed_row,
    log_paths,
    message_row,
    run_sql,
    sorted_tuples,
)


@pytest.fixture(
    params=[cluster.BROADCAST_ROWS, 0], ids=["small batches", "large batches"]
)
def either_batch_size(request, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", request.param)


def test_daily_slices(spark, awkward, landing):
    table_dir = f"{landing.target}/slices"

    def start_query():
        return daily.start_daily_slices(
            spark, landing.feed, landing.messages, landing.target, table_dir
        )

    landing.replay(awkward, start_query, stops=(2, 2))
    assert_same_rows(
        SliceTable(spark, table_dir).read(),
        run_sql(awkward, streams_sql.STREAM_DAILY_SLICES_SQL),
    )


def test_feed_kpis(spark, awkward, landing):
    landing.replay(
        awkward,
        lambda: daily.start_feed_kpis(spark, landing.feed, landing.target),
        stops=(1, 1, 1),
    )
    assert_same_rows(
        daily.kpi_table(spark, landing.target).read(),
        run_sql(awkward, streams_sql.STREAM_FEED_KPIS_SQL),
    )


def test_running_stream_rewrites_only_changed_partitions(spark, landing, tmp_path):
    (tmp_path / "feed").mkdir()
    query = daily.start_feed_kpis(
        spark,
        landing.feed,
        landing.target,
        interval="100 milliseconds",
        files_per_batch=1,
    )
    try:
        landing.deliver([feed_row(1), feed_row(1, time=NOON - timedelta(1))])
        query.processAllAvailable()
        initial_files = set(tmp_path.glob("target/kpis/*/*.parquet"))
        landing.deliver([feed_row(1), feed_row(2, "like")])
        landing.deliver([feed_row(1, time=None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert [file.parent.name for file in initial_files if file.exists()] == [
        "date=2022-11-13"
    ]
    assert sorted_tuples(
        daily.kpi_table(spark, landing.target).read(), "users", "views", "likes"
    ) == [(1, 1, 0), (2, 2, 1)]


def test_message_dedup(spark, awkward, landing, either_batch_size):
    landing.replay(
        awkward,
        lambda: dedup.start_message_dedup(spark, landing.messages, landing.target),
        stops=(1, 2),
    )
    deduplicated_df = (
        dedup.message_table(spark, landing.target)
        .read()
        .select(*MESSAGE_EVENT_SCHEMA.names)
    )
    assert_same_rows(
        deduplicated_df, run_sql(awkward, streams_sql.STREAM_MESSAGE_DEDUP_SQL)
    )
    null_time_rows = run_sql(
        awkward, "SELECT * FROM message_actions WHERE time IS NULL"
    )
    assert_same_rows(
        dedup.quarantine_table(spark, landing.target).read().drop("batch_id"),
        null_time_rows,
    )
    compacted_df = dedup.compact_messages(
        spark, landing.target, f"{landing.target}/by-day"
    )
    assert_same_rows(
        compacted_df.select(*MESSAGE_EVENT_SCHEMA.names),
        run_sql(awkward, streams_sql.STREAM_MESSAGE_DEDUP_SQL),
    )


def test_message_compaction_rewrites_only_partitions_with_new_rows(
    spark, landing, tmp_path
):
    table_dir = tmp_path / "by-day"
    yesterday = NOON - timedelta(1)

    def ingest(*messages):
        landing.deliver([], messages)
        dedup.start_message_dedup(
            spark, landing.messages, landing.target
        ).awaitTermination()

    def compact(period=None):
        dedup.compact_messages(spark, landing.target, str(table_dir), period)
        return sorted(table_dir.glob("*/*.parquet"))

    assert compact() == []
    ingest(message_row(1, 2), message_row(3, 4, time=yesterday))
    ingest(message_row(1, 2), message_row(5, 6))
    (today_file,) = compact(DateRange(NOON.date(), NOON.date()))
    files = compact()
    assert files[1:] == [today_file] and compact() == files

    ingest(message_row(7, 8, time=yesterday), message_row(5, 6))
    rewritten_file, unchanged_file = compact()
    assert rewritten_file != files[0] and unchanged_file == today_file
    assert sorted(
        sorted_tuples(scan_message_actions(spark, str(table_dir)), "user_id")
    ) == [(1,), (3,), (5,), (7,)]


def test_like_attribution(spark, awkward, landing, either_batch_size):
    landing.replay(
        awkward,
        lambda: attribution.start_like_attribution(spark, landing.feed, landing.target),
        (1, 1),
    )
    likes_df = attribution.compact_likes(
        spark, landing.target, f"{landing.target}/likes"
    ).drop("date")
    assert_same_rows(
        likes_df, run_sql(awkward, streams_sql.STREAM_LIKE_ATTRIBUTION_SQL)
    )


def test_late_view_from_previous_day_updates_like_attribution(spark, landing):
    liked_at = datetime(2022, 11, 14, 0, 10)

    def ingest_and_get_delay(action, seconds_before_like):
        landing.deliver(
            [feed_row(1, action, liked_at - timedelta(seconds=seconds_before_like))]
        )
        attribution.start_like_attribution(
            spark, landing.feed, landing.target
        ).awaitTermination()
        ((delay,),) = sorted_tuples(
            attribution.read_attributed_likes(spark, landing.target), "delay_seconds"
        )
        return delay

    events = [
        ("like", 0),
        ("view", 3600.000001),
        ("view", 3600),
        ("view", 700.9),
        ("view", 800),
        ("like", 0),
    ]
    assert [ingest_and_get_delay(*event) for event in events] == [
        None,
        None,
        3600,
        700,
        700,
        700,
    ]


def test_stream_rejects_files_with_mismatched_schema(spark, awkward, landing):
    with pytest.raises(SchemaMismatchError, match="action is missing"):
        daily.start_feed_kpis(spark, log_paths(awkward)[1], landing.target)
