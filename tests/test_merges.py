"""Test tables that are maintained incrementally from newly arrived data."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from feedgauge import cluster
from feedgauge.jobs.summaries import (
    MAX_OPEN_PARTITIONS,
    MAX_FILE_WRITERS_KEY,
    merge_profile_history,
    merge_user_totals,
)
from feedgauge.plans.behaviour_sql import USER_PROFILE_HISTORY_SQL
from feedgauge.sources.schemas import FEED_LOG_SCHEMA
from feedgauge.sources.tables import LandingTable
from tests.support import (
    NOON,
    assert_same_rows,
    failing_write,
    feed_row,
    log_paths,
    message_row,
    overtaken_by,
    run_sql,
    track_scanned_rows,
    track_shuffled_rows,
    sorted_tuples,
    write_dataset,
    write_rows,
)


def days(offset):
    return NOON + timedelta(offset)


def test_merge_reads_only_files_with_unprocessed_rows(spark, tmp_path):
    log_dir = tmp_path / "the feed"
    table_path = str(tmp_path / "totals")
    for day in range(12):
        rows = [feed_row(1, time=days(day)), feed_row(2, time=days(day + 0.4))]
        write_rows(log_dir / f"part {day:02}.parquet", rows, FEED_LOG_SCHEMA)
    merge_user_totals(spark, str(log_dir), table_path, days(9.2))
    # Corrupt the merged files so that rereading them fails. Keep the first, which supplies the schema.
    for day in range(1, 9):
        (log_dir / f"part {day:02}.parquet").write_bytes(b"not to be read again")
    write_rows(
        log_dir / "part 12.parquet", [feed_row(3, time=days(12))], FEED_LOG_SCHEMA
    )
    for _ in range(2):
        assert sorted_tuples(
            merge_user_totals(spark, str(log_dir), table_path), "user_id", "views"
        ) == [(1, 12), (2, 12), (3, 1)]


def test_late_arriving_rows_split_and_merge_profile_versions(spark, tmp_path):
    feed_rows = [
        feed_row(user_id, time=days(day))
        for user_id in (1, 2, 3)
        for day in range(3)
        if (user_id, day) != (2, 1)
    ]
    feed_rows += [feed_row(2, time=days(1), os="Android")]
    feed_rows += [
        feed_row(1, time=days(1.1), os="Web", received_at=days(5)),
        feed_row(2, time=days(1), received_at=days(5)),
    ]
    source_paths = log_paths(write_dataset(tmp_path / "data", feed_actions=feed_rows))
    table_path = str(tmp_path / "history")
    assert (
        merge_profile_history(spark, *source_paths, table_path, days(4)).count()
        == 1 + 3 + 1
    )
    assert sorted(
        sorted_tuples(
            merge_profile_history(spark, *source_paths, table_path),
            "user_id",
            "valid_from",
            "valid_to",
            "os",
        )
    ) == [
        (1, days(0), days(1.1), "iOS"),
        (1, days(1.1), days(2), "Web"),
        (1, days(2), None, "iOS"),
        (2, days(0), None, "iOS"),
        (3, days(0), None, "iOS"),
    ]


def test_profile_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward, tmp_path
):
    def run_merge(received_before=None):
        return merge_profile_history(
            spark, *log_paths(awkward), str(tmp_path), received_before
        )

    run_merge(datetime(2022, 11, 5, 12))
    with failing_write(1, after_writing=True):
        run_merge(datetime(2022, 11, 15))
    run_merge()
    assert_same_rows(run_merge(), run_sql(awkward, USER_PROFILE_HISTORY_SQL))


def test_rows_are_counted_once_with_overlapping_arrival_times_and_concurrent_merges(
    spark, landing
):
    def run_merge():
        return merge_user_totals(spark, landing.feed, landing.target)

    landing.deliver([feed_row(1, time=days(0)), feed_row(1, time=days(1))])
    run_merge()
    landing.deliver(
        [
            feed_row(2, time=days(1)),
            feed_row(3, time=days(-5)),
            feed_row(1, time=days(2)),
        ]
    )
    with overtaken_by(run_merge):
        assert sorted_tuples(run_merge(), "user_id", "views") == [
            (1, 3),
            (2, 1),
            (3, 1),
        ]


def test_lagging_log_is_fully_merged_and_rewrites_only_affected_data(
    spark, landing, tmp_path
):
    def run_merge():
        return merge_profile_history(
            spark, landing.feed, landing.messages, landing.target
        )

    landing.deliver(
        [feed_row(user_id, time=days(day)) for user_id in range(3000) for day in (0, 3)]
    )
    run_merge()
    existing_files = set(tmp_path.glob("target/**/*.parquet"))
    landing.deliver(
        messages=[message_row(7, 1, days(0.1), os="Web"), message_row(-1, 1, days(0))]
    )
    assert sorted(
        sorted_tuples(
            run_merge().where("user_id IN (-1, 7, 8)"), "user_id", "valid_from", "os"
        )
    ) == [
        (-1, days(0), "iOS"),
        (7, days(0), "iOS"),
        (7, days(0.1), "Web"),
        (7, days(3), "iOS"),
        (8, days(0), "iOS"),
    ]
    assert run_merge().count() == 3003
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.glob("target/**/*.parquet")) - existing_files
        )
        < 750
    )


@pytest.mark.parametrize("broadcast_rows", [cluster.BROADCAST_ROWS, 0])
def test_profile_merge_deduplicates_events_and_shuffles_them_once(
    spark, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(cluster, "TASK_ROWS", 2000)
    feed_rows = [
        feed_row(user_id, time=NOON + timedelta(seconds=second))
        for user_id in range(5)
        for second in range(1000)
    ]
    data_dir = write_dataset(
        tmp_path / "data", feed_actions=feed_rows + [feed_row(9)] * 3000
    )
    with track_shuffled_rows(spark) as shuffled_row_counts:
        history_df = merge_profile_history(
            spark, *log_paths(data_dir), str(tmp_path / "history")
        )
    assert_same_rows(history_df, run_sql(data_dir, USER_PROFILE_HISTORY_SQL))
    assert 5000 < sum(shuffled_row_counts) < 5500


def test_profile_history_matches_sql_when_batches_exceed_broadcast_threshold(
    spark, monkeypatch, awkward, tmp_path
):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 0)
    for received_before in (
        datetime(2022, 11, 5, 12),
        datetime(2022, 11, 15, 23),
        None,
    ):
        history_df = merge_profile_history(
            spark, *log_paths(awkward), str(tmp_path), received_before
        )
    assert_same_rows(history_df, run_sql(awkward, USER_PROFILE_HISTORY_SQL))


def test_profile_merge_scans_new_events_twice_and_profile_observations_once(
    spark, landing
):
    def merge_and_count_scanned_rows(received_before=None):
        with track_scanned_rows(spark) as scanned_row_counts:
            merge_profile_history(
                spark, landing.feed, landing.messages, landing.target, received_before
            )
        return sum(scanned_row_counts)

    for day in (0, 2):
        landing.deliver(
            [
                feed_row(second % 5, time=days(day) + timedelta(seconds=second))
                for second in range(5000)
            ]
        )
    # A cutoff adds one scan of the arrival times in both files, after which the later file is skipped.
    assert (
        (2 + 3) * 5000 <= merge_and_count_scanned_rows(days(1)) < (2 + 3) * 5000 + 500
    )
    assert 3 * 5000 <= merge_and_count_scanned_rows() < 3 * 5000 + 500


def test_profile_merge_matches_full_recompute_across_cutoff_with_edge_case_rows(
    spark, landing, tmp_path
):
    def run_merge(received_before=None):
        return merge_profile_history(
            spark, landing.feed, landing.messages, landing.target, received_before
        )

    def recompute_history(*feed_rows):
        return run_sql(
            write_dataset(tmp_path / str(len(feed_rows)), feed_actions=feed_rows),
            USER_PROFILE_HISTORY_SQL,
        )

    early_rows = [
        feed_row(1),
        feed_row(1),
        feed_row(None),
        feed_row(2, time=None),
        feed_row(2, os=None),
    ]
    row_before_cutoff = feed_row(1, time=days(0.1), gender=None, age=None)
    row_after_cutoff = feed_row(3, time=days(2))
    rows_at_cutoff = [
        feed_row(1, time=days(0.05), os="", received_at=days(1)),
        feed_row(1, time=days(1)),
    ]
    for file_rows in (
        early_rows,
        [row_before_cutoff, row_after_cutoff],
        rows_at_cutoff,
        [],
    ):
        landing.deliver(file_rows)
    assert run_merge(days(-1)).count() == 0
    assert_same_rows(
        run_merge(days(1)), recompute_history(*early_rows, row_before_cutoff)
    )
    assert_same_rows(
        run_merge(),
        recompute_history(
            *early_rows, row_before_cutoff, row_after_cutoff, *rows_at_cutoff
        ),
    )


def test_profile_merge_isolates_write_config_from_shared_session(
    spark, monkeypatch, landing
):
    original_append = LandingTable.append
    write_configs = []
    inherited_key = "parquet.page.row.count.limit"

    def record_config_and_append(table, df):
        writer_conf = df.sparkSession.conf
        write_configs.append(
            (
                spark.conf.get(MAX_FILE_WRITERS_KEY, None),
                writer_conf.get(MAX_FILE_WRITERS_KEY),
                writer_conf.get(inherited_key),
            )
        )
        original_append(table, df)

    monkeypatch.setattr(LandingTable, "append", record_config_and_append)
    landing.deliver(
        [feed_row(1, time=days(day)) for day in (0, 1, 0)]
        + [feed_row(None), feed_row(2, os=None)]
    )
    with cluster.setting(spark, inherited_key, 1000):
        history_df = merge_profile_history(
            spark, landing.feed, landing.messages, landing.target
        )
    assert write_configs == [(None, str(MAX_OPEN_PARTITIONS), "1000")]
    assert sorted_tuples(history_df, "user_id", "valid_from", "valid_to") == [
        (1, days(0), None)
    ]
