"""Test user-day tables bucketed by user."""

from datetime import date

import pytest

from feedgauge.functions.clock import DateRange
from feedgauge.jobs.user_days import UserDayTables, store_user_days
from feedgauge.plans.engagement_sql import USER_DAY_FACTS_SQL, USER_MESSAGE_DAILY_SQL
from tests.support import assert_same_rows, log_paths, physical_plan, run_sql


def november_period(start_day, end_day):
    return DateRange(date(2022, 11, start_day), date(2022, 11, end_day))


def filter_sql_by_period(sql, period):
    return f"SELECT * FROM ({sql}) WHERE event_date BETWEEN '{period.first}' AND '{period.last}'"


@pytest.fixture(scope="module")
def stored(spark, awkward, tmp_path_factory):
    """Write five days in two overlapping loads, dropping the catalog entries after each to simulate a new application."""
    output_dir = tmp_path_factory.mktemp("user-days") / "with space"
    for period in (november_period(11, 13), november_period(13, 15)):
        store_user_days(spark, *log_paths(awkward), str(output_dir), period, buckets=3)
        for table in spark.catalog.listTables(pattern="user_days_3_*"):
            spark.sql(f"DROP TABLE {table.name}")
    return output_dir


@pytest.mark.parametrize("period", [None, november_period(12, 13)])
@pytest.mark.parametrize(
    ("join", "sql"),
    [
        (UserDayTables.message_days, USER_MESSAGE_DAILY_SQL),
        (UserDayTables.facts, USER_DAY_FACTS_SQL),
    ],
    ids=["sent and received", "feed and messages"],
)
def test_bucketed_joins_match_reference_sql_without_shuffle(
    spark, awkward, stored, join, sql, period
):
    joined_df = join(UserDayTables(spark, str(stored)), period)
    plan = physical_plan(joined_df)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert ("PartitionFilters" in plan) == bool(period)
    assert_same_rows(
        joined_df,
        run_sql(awkward, filter_sql_by_period(sql, period or november_period(11, 15))),
    )


def test_partition_has_one_file_per_bucket_and_bucket_count_is_fixed(spark, stored):
    assert len(list(stored.glob("*/stored_day=2022-11-13/*.parquet"))) == 3 * 3
    with pytest.raises(ValueError, match="has 3 buckets"):
        UserDayTables(spark, str(stored), buckets=4)
