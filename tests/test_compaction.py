"""Tests for the scan, shuffle and file costs of compacting the feed log into daily partitions."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq

from feedgauge import cluster
from feedgauge.jobs.logs import compact_feed_log
from feedgauge.plans.logs_sql import FEED_LOG_COMPACTION_SQL
from tests.support import (
    NOON,
    assert_same_rows,
    feed_row,
    log_paths,
    minutes,
    run_sql,
    track_scanned_rows,
    track_shuffled_rows,
    write_dataset,
)


def test_compaction_preaggregates_duplicates_and_shuffles_once_into_few_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(cluster, "TASK_ROWS", 5000)
    feed = [feed_row(minute % 50, time=minutes(minute)) for minute in range(20_000)]
    duplicates = [
        feed_row(None, time=None, received_at=minutes(i)) for i in range(10_000)
    ]
    dataset_dir = write_dataset(tmp_path / "data", feed_actions=feed + duplicates)
    with track_shuffled_rows(spark) as shuffled_rows:
        compacted_df = compact_feed_log(
            spark, log_paths(dataset_dir)[0], str(tmp_path / "log")
        )
    assert_same_rows(compacted_df, run_sql(dataset_dir, FEED_LOG_COMPACTION_SQL))
    assert len(feed) < sum(shuffled_rows) < len(feed) + cluster.NUM_SALTS + 100
    partition_dirs = list(tmp_path.glob("log/log_date=*"))
    files = list(tmp_path.glob("log/*/*.parquet"))
    assert len(files) <= 2 * (
        len(partition_dirs)
        + cluster.estimate_num_partitions(spark, len(feed + duplicates))
    )


def test_log_is_scanned_once_to_count_and_once_to_deduplicate_despite_malformed_rows(
    spark, tmp_path
):
    feed = [feed_row(step % 50, time=minutes(step / 10)) for step in range(5000)]
    edge_cases = [
        feed_row(None),
        feed_row(1, time=None),
        feed_row(1, None, os=None, post_id=None),
        feed_row(1, "", os="ios "),
    ]
    edge_cases += [
        feed_row(1, time=datetime(year, 1, 1), received_at=NOON)
        for year in (1, 1969, 1970, 9999)
    ]
    feed += edge_cases + [row | {"received_at": minutes(-1)} for row in edge_cases]
    dataset_dir = write_dataset(tmp_path / "data", feed_actions=feed)
    with track_scanned_rows(spark) as scanned_rows:
        compacted_df = compact_feed_log(
            spark, log_paths(dataset_dir)[0], str(tmp_path / "log")
        )
    assert_same_rows(compacted_df, run_sql(dataset_dir, FEED_LOG_COMPACTION_SQL))
    assert 2 * len(feed) <= sum(scanned_rows) < 2 * len(feed) + 500


def test_traffic_spike_is_partitioned_evenly_with_duplicates_colocated(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(cluster, "TASK_ROWS", 1000)
    spike_rows = [
        feed_row(user, received_at=NOON + timedelta(i))
        for i in range(2)
        for user in range(5000)
    ]
    dataset_dir = write_dataset(tmp_path / "data", feed_actions=spike_rows)
    compacted_df = compact_feed_log(
        spark, log_paths(dataset_dir)[0], str(tmp_path / "log")
    )
    assert_same_rows(compacted_df, run_sql(dataset_dir, FEED_LOG_COMPACTION_SQL))
    assert (
        max(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("log/*/*.parquet")
        )
        < 600
    )
