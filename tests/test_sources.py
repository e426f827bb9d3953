import shutil
from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from feedgauge import cluster
from feedgauge.functions.clock import DateRange
from feedgauge.jobs.logs import compact_feed_log, store_logs_by_day
from feedgauge.jobs.summaries import UNIT_TOTALS_SCHEMA, merge_user_totals
from feedgauge.operators.filters import filter_previous_day
from feedgauge.plans.catalog import discover_queries, discover_sql_definitions
from feedgauge.plans.logs_sql import FEED_LOG_COMPACTION_SQL, USER_TOTALS_MERGE_SQL
from feedgauge.sources.readers import scan_feed_actions, scan_message_actions
from feedgauge.sources.schemas import SchemaMismatchError
from feedgauge.sources.snapshots import SnapshotTable
from tests.support import (
    assert_same_rows,
    failing_write,
    make_feed_df,
    feed_row,
    log_paths,
    physical_plan,
    run_sql,
)


def test_scan_rejects_missing_column(spark, awkward):
    with pytest.raises(SchemaMismatchError, match="receiver_id is missing"):
        scan_message_actions(spark, log_paths(awkward)[0])


def test_scan_rejects_column_type_mismatch(spark, tmp_path):
    make_feed_df(spark, [feed_row(1)]).withColumn("age", lit("30")).write.parquet(
        f"{tmp_path}/feed"
    )
    with pytest.raises(SchemaMismatchError, match="age is string, expected int"):
        scan_feed_actions(spark, f"{tmp_path}/feed")


def test_scan_accepts_catalog_name_and_drops_extra_columns(spark):
    feed_df = make_feed_df(spark, [feed_row(1)])
    feed_df.withColumn("city", lit("Rome")).createOrReplaceTempView("wider_feed")
    assert_same_rows(scan_feed_actions(spark, "wider_feed"), feed_df)


def test_compaction_is_idempotent_and_enables_partition_pruning(
    spark, awkward, tmp_path
):
    for _ in range(2):
        compacted_df = compact_feed_log(spark, log_paths(awkward)[0], str(tmp_path))
    assert_same_rows(compacted_df, run_sql(awkward, FEED_LOG_COMPACTION_SQL))
    assert (tmp_path / "log_date=__HIVE_DEFAULT_PARTITION__").is_dir()
    previous_day_df = filter_previous_day(
        scan_feed_actions(spark, str(tmp_path)), date(2022, 11, 15)
    )
    assert (
        ">= 2022-11-14), (log_date"
        in physical_plan(previous_day_df).partition("PartitionFilters")[2]
    )
    assert (
        previous_day_df.count()
        == compacted_df.where("date(time) = '2022-11-14'").count()
    )


@pytest.fixture(scope="module")
def stored_by_day(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("by-day"))
    store_logs_by_day(spark, *log_paths(awkward), output_dir)
    store_logs_by_day(
        spark,
        *log_paths(awkward),
        output_dir,
        DateRange(date(2022, 11, 14), date(2022, 11, 14)),
    )
    for table in ("experiments", "stored_slices"):
        shutil.copy(f"{awkward}/{table}.parquet", output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name",
    ["slice_backfill", "current_alerts", "split_balance_check", "log_quality_audit"],
)
def test_queries_on_date_partitioned_logs_match_reference_sql(
    spark, awkward, stored_by_day, name
):
    assert_same_rows(
        discover_queries()[name](spark, stored_by_day),
        run_sql(awkward, discover_sql_definitions()[name]),
    )


def test_merged_totals_are_independent_of_batching_and_replays(
    spark, awkward, tmp_path
):
    feed_path = log_paths(awkward)[0]
    for day in (1, 9, 9, 4, 14):
        merge_user_totals(spark, feed_path, str(tmp_path), datetime(2022, 11, day))
    for _ in range(2):
        totals_df = merge_user_totals(spark, feed_path, str(tmp_path))
    assert_same_rows(totals_df, run_sql(awkward, USER_TOTALS_MERGE_SQL))
    assert (
        SnapshotTable(spark, str(tmp_path), UNIT_TOTALS_SCHEMA).snapshot().version == 4
    )


def test_interrupted_merge_is_not_committed(spark, awkward, tmp_path):
    feed_path = log_paths(awkward)[0]
    cutoff = datetime(2022, 11, 1)
    next_cutoff = datetime(2023, 1, 1)
    initial_df = merge_user_totals(spark, feed_path, str(tmp_path), cutoff)
    with failing_write(1, after_writing=False):
        merge_user_totals(spark, feed_path, str(tmp_path), next_cutoff)
    assert_same_rows(
        SnapshotTable(spark, str(tmp_path), UNIT_TOTALS_SCHEMA).snapshot().read(),
        initial_df,
    )
    assert_same_rows(
        merge_user_totals(spark, feed_path, str(tmp_path), next_cutoff),
        run_sql(awkward, USER_TOTALS_MERGE_SQL),
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert cluster.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_checkpoint_dir(session)


def test_local_mode_falls_back_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = Mock(master="local[2]", **{"getCheckpointDir.return_value": None})
    checkpoint_dir = cluster.get_checkpoint_dir(
        SimpleNamespace(conf={}, sparkContext=context)
    )
    assert [str(path) for path in tmp_path.iterdir()] == [checkpoint_dir]
    context.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_temporary_config_is_reverted_and_does_not_override_session_config(spark):
    session = spark.newSession()
    key = "spark.sql.files.maxRecordsPerFile"
    with cluster.setting(session, key, 5):
        assert session.conf.get(key) == "5"
    assert session.conf.get(key) == "0"
    session.conf.set(key, 7)
    with cluster.setting(session, key, 5):
        assert session.conf.get(key) == "7"
    assert session.conf.get(key) == "7"


def test_only_small_dataframes_are_broadcast(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        df.join(cluster.broadcast_if_small(df, 10), "id")
    )
    assert "SortMergeJoin" in physical_plan(
        df.join(cluster.broadcast_if_small(df, 10**9), "id")
    )
