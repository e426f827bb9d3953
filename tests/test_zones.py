"""Tests that zone maps enable file skipping in date filters without changing query results."""

import shutil
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from feedgauge.functions.clock import DateRange
from feedgauge.jobs.logs import map_zones
from feedgauge.operators import filters
from feedgauge.plans.catalog import discover_queries, discover_sql_definitions
from feedgauge.plans.logs import log_zone_map
from feedgauge.sources import zones
from feedgauge.sources.readers import scan_feed_actions, scan_logs
from feedgauge.sources.schemas import FEED_LOG_SCHEMA
from feedgauge.sources.snapshots import SnapshotTable
from tests.support import (
    NOON,
    LandingZone,
    assert_same_rows,
    feed_row,
    log_paths,
    message_row,
    run_sql,
    sorted_tuples,
    unreadable,
    write_rows,
)

MIDNIGHT = datetime(2022, 11, 14)


def days(count):
    return MIDNIGHT + timedelta(count)


@pytest.fixture(scope="module")
def half_days(spark, tmp_path_factory):
    """Create twelve days of zone-mapped logs, one file per half-day with rows at its first and last microsecond."""
    landing = LandingZone(tmp_path_factory.mktemp("zones") / "with space")
    landing.deliver()
    files = {None: landing.deliver([feed_row(1, time=None)], [message_row(1, 2, None)])}
    for half_day in range(-20, 4):
        times = days(half_day / 2), days(half_day / 2 + 0.5) - timedelta.resolution
        files[half_day] = landing.deliver(
            [feed_row(1, time=ts) for ts in times],
            [message_row(1, 2, ts) for ts in times],
        )
    map_zones(spark, landing.feed, landing.messages)
    return landing, files


@pytest.mark.parametrize(
    ("keep", "argument", "halves"),
    [
        (filters.filter_previous_day, NOON, range(-2, 0)),
        (filters.filter_trailing_days, NOON, range(-14, 0)),
        (
            filters.filter_date_range,
            DateRange(days(-9).date(), days(-8).date()),
            range(-18, -14),
        ),
        (filters.filter_closed_buckets, NOON + timedelta(minutes=7), range(-2, 1)),
    ],
)
def test_filter_reads_only_files_overlapping_its_range(
    spark, half_days, keep, argument, halves
):
    landing, files = half_days
    with unreadable(
        path
        for half_day, paths in files.items()
        if half_day not in halves
        for path in paths
    ):
        for log_df in scan_logs(spark, landing.feed, landing.messages):
            times = sorted(
                ts for (ts,) in sorted_tuples(keep(log_df, argument), "time")
            )
            assert times[::2] == [days(half_day / 2) for half_day in halves] and len(
                times
            ) == 2 * len(halves)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            keep(log_df.drop(zones.LOG_FILE), argument).collect()


def test_stale_zone_map_drops_no_rows_and_refresh_skips_unchanged_files(
    spark, landing, monkeypatch
):
    def get_previous_day_users():
        return sorted_tuples(
            filters.filter_previous_day(
                scan_feed_actions(spark, landing.feed, location), NOON
            ),
            "user_id",
        )

    monkeypatch.setattr(zones, "ADDITIONS_PER_REWRITE", 1)
    location = f"{landing.target}/zones"
    rewritten_file, unchanged_file = (
        landing.deliver([feed_row(user_id, time=days(-5))])[0] for user_id in (1, 2)
    )
    zones.ZoneMap(spark, location).refresh(landing.feed)
    write_rows(
        rewritten_file,
        [feed_row(1, time=days(-1)), feed_row(1, time=days(-5))],
        FEED_LOG_SCHEMA,
    )
    landing.deliver([feed_row(3, time=days(-1), received_at=days(9))])
    with unreadable([unchanged_file]):
        assert get_previous_day_users() == [(1,), (3,)]
        refreshed_df = zones.ZoneMap(spark, location).refresh(landing.feed)
        assert get_previous_day_users() == [(1,), (3,)]
    expected = [
        (1, days(-5), days(-5)),
        (1, days(-1), days(-1)),
        (2, days(-5), days(-1)),
    ]
    assert (
        sorted(sorted_tuples(refreshed_df, "rows", "first_time", "last_time"))
        == expected
    )
    assert (
        SnapshotTable(spark, location, zones.ZONE_MAP_SCHEMA).snapshot().read().count()
        == 3
    )


@pytest.fixture(scope="module")
def mapped(spark, awkward, tmp_path_factory):
    """Copy the edge-case dataset, splitting its logs into files by arrival time, and build zone maps."""
    data_dir = tmp_path_factory.mktemp("mapped")
    landing = LandingZone(data_dir)
    landing.feed, landing.messages = log_paths(data_dir)
    for arrival_range in pairwise(map(days, range(-30, 15, 4))):
        landing.deliver_part(awkward, *arrival_range)
    shutil.copy(f"{awkward}/experiments.parquet", data_dir)
    map_zones(spark, *log_paths(data_dir))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "daily_slices",
        "app_report",
        "current_alerts",
        "split_balance_check",
        "log_quality_audit",
    ],
)
def test_zone_maps_do_not_change_query_results(spark, awkward, mapped, name):
    assert_same_rows(
        discover_queries()[name](spark, mapped),
        run_sql(awkward, discover_sql_definitions()[name]),
    )


def test_zone_map_matches_per_file_statistics(spark, awkward, mapped):
    expected_sql = f"""
        SELECT if(contains(filename, 'feed_actions'), 'feed', 'messages') AS log_name, 'file:' || filename AS file,
            count(*) AS rows, min(time) AS first_time, max(time) AS last_time,
            count(DISTINCT time_bucket(INTERVAL 15 MINUTES, time))::INTEGER AS buckets
        FROM read_parquet('{mapped}/*_actions.parquet/*.parquet', filename = true, union_by_name = true) GROUP BY ALL"""
    assert_same_rows(log_zone_map(spark, mapped), run_sql(awkward, expected_sql))


def test_list_log_files_rejects_catalog_table(spark):
    with pytest.raises(ValueError, match="needs a path"):
        zones.list_log_files(spark, "app.feed_actions")
