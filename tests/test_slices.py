from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from feedgauge.functions.clock import DateRange
from feedgauge.jobs.slices import (
    backfill_slices,
    load_daily_slices,
    repair_slice_table,
    restate_slices,
)
from feedgauge.operators.engagement import (
    user_day_facts,
    user_received_daily,
    user_sent_daily,
)
from feedgauge.operators.slices import engagement_slices, profile_slices
from feedgauge.plans.engagement_sql import ALL_SLICES
from feedgauge.sources.commits import WriteConflictError
from feedgauge.sources.readers import scan_logs, scan_slices
from feedgauge.sources.schemas import SLICES_SCHEMA, SchemaMismatchError
from feedgauge.sources.slice_table import SliceTable, create_slice_table
from tests.support import (
    assert_same_rows,
    failing_write,
    make_df,
    log_paths,
    overtaken_by,
    physical_plan,
    run_sql,
    sorted_tuples,
)

DAY = date(2022, 11, 14)
RUN_DATE = DAY + timedelta(1)
EXPECTED = [
    (DAY, "age", "20", 2, 1, 2, 5, 2, 4),
    (DAY, "age", "30", 2, 0, 0, 0, 0, 0),
    (DAY, "gender", "female", 2, 0, 0, 0, 0, 0),
    (DAY, "gender", "male", 2, 1, 2, 5, 2, 4),
    (DAY, "os", "Android", 1, 0, 1, 2, 1, 2),
    (DAY, "os", "iOS", 3, 1, 1, 3, 1, 2),
]


def stale(day):
    return (day, "os", "retired", 1, 1, 1, 1, 1, 1)


def table_with(spark, table_dir, rows):
    table = create_slice_table(spark, str(table_dir))
    table.append(make_df(spark, rows, SLICES_SCHEMA))
    return table


def list_data_files(table_dir):
    return set(table_dir.rglob("*.parquet"))


def test_daily_load_is_idempotent_on_retry(spark, four_users, tmp_path):
    with failing_write(1, after_writing=True):
        load_daily_slices(spark, *log_paths(four_users), str(tmp_path), RUN_DATE)
    assert (
        sorted_tuples(
            load_daily_slices(spark, *log_paths(four_users), str(tmp_path), RUN_DATE)
        )
        == EXPECTED
    )
    assert sorted_tuples(SliceTable(spark, str(tmp_path)).read()) == EXPECTED


def test_keep_feed_receipts_includes_messages_received_by_feed_users(spark, four_users):
    facts_df = user_day_facts(
        *scan_logs(spark, *log_paths(four_users)), keep_feed_receipts=True
    )
    received = sorted_tuples(
        profile_slices(facts_df),
        "dimension_value",
        "messages_received",
        "users_received",
    )
    assert received == [
        ("20", 2, 2),
        ("30", 2, 1),
        ("Android", 3, 2),
        ("female", 2, 1),
        ("iOS", 1, 1),
        ("male", 2, 2),
    ]


@pytest.mark.parametrize("contacts", [user_sent_daily, user_received_daily])
def test_approximate_contact_counts_are_exact_at_low_cardinality(
    spark, awkward, contacts
):
    _, messages_df = scan_logs(spark, *log_paths(awkward))
    assert_same_rows(contacts(messages_df, approximate=True), contacts(messages_df))


def test_slices_do_not_shuffle_feed_by_user(spark, four_users):
    feed_df, messages_df = scan_logs(spark, *log_paths(four_users))
    assert "hashpartitioning(user_id" not in physical_plan(
        engagement_slices(feed_df, messages_df.limit(0))
    )


def test_table_can_be_registered_in_catalog(spark, four_users, tmp_path):
    create_slice_table(spark, str(tmp_path), "engagement")
    assert sorted(spark.table("engagement").dtypes) == sorted(
        (f.name, f.dataType.simpleString()) for f in SLICES_SCHEMA
    )
    for _ in range(2):
        load_daily_slices(
            spark, *log_paths(four_users), str(tmp_path), RUN_DATE, name="engagement"
        )
        assert (
            sorted_tuples(spark.table("engagement"), *SLICES_SCHEMA.names) == EXPECTED
        )


def test_reloading_empty_day_clears_only_its_partition(spark, four_users, tmp_path):
    empty_day = date(2022, 11, 1)
    table = table_with(spark, tmp_path, [stale(empty_day), stale(DAY), stale(DAY)])
    load_daily_slices(
        spark, *log_paths(four_users), str(tmp_path), empty_day + timedelta(1)
    )
    assert sorted_tuples(table.read()) == [stale(DAY), stale(DAY)]


@pytest.mark.parametrize("ansi", [True, False])
def test_int32_overflow_raises_and_leaves_table_unchanged(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    table = table_with(session, tmp_path, [stale(DAY)])
    with pytest.raises(Exception, match="likes = 2147483648 exceeds"):
        table.replace_day(
            DAY, table.read().withColumn("likes", col("likes").cast("long") * 2**31)
        )
    assert sorted_tuples(table.read()) == [stale(DAY)]


@pytest.mark.parametrize("partitions", [[], ["event_date"]])
def test_create_table_rejects_existing_data_with_mismatched_schema(
    spark, tmp_path, partitions
):
    spark.range(1).withColumn("event_date", lit(DAY)).write.partitionBy(
        *partitions
    ).parquet(f"{tmp_path}/other")
    with pytest.raises(SchemaMismatchError):
        create_slice_table(spark, f"{tmp_path}/other")


def test_interrupted_backfill_resumes_without_rewriting_existing_partitions(
    spark, awkward, tmp_path
):
    with failing_write(2, after_writing=False):
        backfill_slices(spark, *log_paths(awkward), str(tmp_path), days_per_commit=10)
    existing_files = set(SliceTable(spark, str(tmp_path)).read().inputFiles())
    added_df = backfill_slices(
        spark, *log_paths(awkward), str(tmp_path), days_per_commit=10
    )
    assert len(existing_files) == 10 and existing_files < set(
        SliceTable(spark, str(tmp_path)).read().inputFiles()
    )
    assert min(sorted_tuples(added_df, "event_date")) == (date(2022, 10, 29),)
    assert_same_rows(
        SliceTable(spark, str(tmp_path)).read(), run_sql(awkward, ALL_SLICES)
    )
    assert backfill_slices(spark, *log_paths(awkward), str(tmp_path)).isEmpty()


def test_restatement_upserts_changed_rows_and_is_idempotent(
    spark, four_users, tmp_path
):
    outdated_row = (*EXPECTED[0][:3], 0, 0, 0, 0, 0, 0)
    table = table_with(
        spark, tmp_path, [outdated_row, outdated_row, *EXPECTED[2:], stale(DAY)]
    )
    restated_df = restate_slices(
        spark, *log_paths(four_users), str(tmp_path), DateRange(DAY, DAY)
    )
    assert sorted_tuples(restated_df) == [(*EXPECTED[0], False), (*EXPECTED[1], True)]
    assert sorted_tuples(table.read()) == [*EXPECTED, stale(DAY)]
    files = list_data_files(tmp_path)
    assert restate_slices(spark, *log_paths(four_users), str(tmp_path)).isEmpty()
    assert list_data_files(tmp_path) == files


def test_upsert_key_matching_is_null_safe(spark, tmp_path):
    table = table_with(spark, tmp_path, [(DAY, "age", None, 1, 1, 1, 1, 1, 1)])
    table.upsert(make_df(spark, [(DAY, "age", None, 2, 2, 2, 2, 2, 2)], SLICES_SCHEMA))
    assert sorted_tuples(table.read(), "views") == [(2,)]


def test_repair_preserves_source_and_creates_writable_table(
    spark, four_users, tmp_path
):
    earlier_row = stale(DAY - timedelta(1))
    damaged_path = str(tmp_path / "damaged")
    repaired_path = str(tmp_path / "repaired")
    source = table_with(spark, damaged_path, [earlier_row, earlier_row])
    with pytest.raises(ValueError, match="location of its own"):
        repair_slice_table(spark, damaged_path, f"{damaged_path}/")
    for _ in range(2):
        assert sorted_tuples(
            repair_slice_table(spark, damaged_path, repaired_path)
        ) == [(*earlier_row, 2, False)]
    load_daily_slices(spark, *log_paths(four_users), repaired_path, RUN_DATE)
    assert sorted_tuples(SliceTable(spark, repaired_path).read()) == [
        earlier_row,
        *EXPECTED,
    ]
    assert sorted_tuples(source.read()) == [earlier_row, earlier_row]


def make_slices_df(spark, *rows):
    """Build a slices DataFrame from (day of month, OS, views) tuples."""
    slices = [
        (DAY.replace(day=day), "os", os_name, views, 0, 0, 0, 0, 0)
        for day, os_name, views in rows
    ]
    return make_df(spark, slices, SLICES_SCHEMA)


def collect_slice_views(slices_df):
    return sorted(
        (day.day, os_name, views)
        for day, _, os_name, views, *_ in sorted_tuples(slices_df)
    )


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_multi_partition_write_is_atomic(spark, tmp_path, committed):
    old_rows = [(day, "old", 1) for day in (1, 2, 3)]
    new_rows = [(day, "new", 2) for day in (2, 3, 4)]
    table = create_slice_table(spark, str(tmp_path))
    table.append(make_slices_df(spark, *old_rows))
    pre_write_df = table.read()
    with failing_write(1, after_writing=committed):
        table.replace_days(make_slices_df(spark, *new_rows))
    assert len(list_data_files(tmp_path)) == 6
    assert collect_slice_views(scan_slices(spark, str(tmp_path))) == (
        [old_rows[0], *new_rows] if committed else old_rows
    )
    assert (
        collect_slice_views(pre_write_df)
        == collect_slice_views(table.read(version=1))
        == old_rows
    )


def test_concurrent_writes_conflict_only_on_overlapping_partitions(spark, tmp_path):
    writer, other_writer = (
        create_slice_table(spark, f"{tmp_path}/the slices", "contested")
        for _ in range(2)
    )
    with overtaken_by(
        lambda: other_writer.replace_days(make_slices_df(spark, (1, "theirs", 1)))
    ):
        writer.replace_days(make_slices_df(spark, (2, "ours", 1)))
    with overtaken_by(
        lambda: other_writer.append(make_slices_df(spark, (2, "theirs", 1)))
    ), pytest.raises(WriteConflictError):
        writer.replace_days(make_slices_df(spark, (2, "stale", 0), (3, "stale", 0)))
    expected = [(1, "theirs", 1), (2, "ours", 1), (2, "theirs", 1)]
    assert (
        collect_slice_views(writer.read())
        == collect_slice_views(spark.table("contested"))
        == expected
    )


def test_concurrent_upserts_to_same_partition_do_not_lose_updates(spark, tmp_path):
    def upsert(row):
        SliceTable(spark, str(tmp_path)).upsert(make_slices_df(spark, row))

    rows = [(1, f"writer {writer_id}", writer_id) for writer_id in range(6)]
    with overtaken_by(lambda: upsert(rows[0])):
        upsert(rows[1])
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert, rows[2:]))
    assert collect_slice_views(SliceTable(spark, str(tmp_path)).read()) == rows


def test_date_partitioned_parquet_is_migrated_once(spark, tmp_path):
    location = f"{tmp_path}/slices"
    make_slices_df(spark, (1, "old", 1), (2, "old", 1)).write.partitionBy(
        "event_date"
    ).parquet(location)
    with failing_write(1, after_writing=False):
        create_slice_table(spark, location)
    assert collect_slice_views(
        SliceTable(spark, location).read([DAY.replace(day=2)])
    ) == [(2, "old", 1)]
    create_slice_table(spark, location).replace_days(
        make_slices_df(spark, (2, "new", 2))
    )
    assert collect_slice_views(create_slice_table(spark, location).read()) == [
        (1, "old", 1),
        (2, "new", 2),
    ]
