"""Test physical plan properties that cannot be verified from results on small data."""

import re

import pytest

from feedgauge.plans.catalog import discover_queries
from tests.support import physical_plan

QUERIES = discover_queries()


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("daily_feed_kpis", [{"user_id", "time", "action"}]),
        ("audience_by_service", [{"user_id", "time"}] * 2),
        ("alert_backtest", [{"user_id", "time", "action"}, {"user_id", "time"}]),
        ("select_report_day", [{"user_id", "time", "action"}, {"user_id", "time"}]),
        ("bucket_gaps", [{"time"}] * 2),
        ("compare_sensitivity", [{"user_id", "time", "action", "exp_group"}]),
        ("bootstrap_ctr", [{"user_id", "time", "action", "exp_group"}]),
    ],
)
def test_each_log_is_scanned_once_with_column_pruning(spark, sample, name, scans):
    assert scanned_columns(physical_plan(QUERIES[name](spark, sample))) == scans


def test_period_and_arm_filters_are_pushed_down(spark, sample):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        physical_plan(QUERIES["user_experiment_metrics"](spark, sample)),
    )
    for predicate in (
        "GreaterThanOrEqual(time,2022-11-02T00:00)",
        "LessThan(time,2022-11-09T00:00)",
        "In(exp_group",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize("name", ["top_users_daily", "linearized_likes"])
def test_shared_subplan_reuses_shuffle_exchange(spark, sample, name):
    result_df = QUERIES[name](spark, sample)
    result_df.collect()
    assert re.search(r"ReusedExchange.*\nOutput.*user_id", physical_plan(result_df))


def test_top_users_applies_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        physical_plan(QUERIES["top_users_daily"](spark, sample)),
    )


@pytest.mark.parametrize("name", ["slice_by_os", "slice_by_gender", "slice_by_age"])
def test_slices_do_not_group_feed_by_user(spark, sample, name):
    aggregates = re.findall(
        r"Keys .*\nFunctions .*sum\(views.*",
        physical_plan(QUERIES[name](spark, sample)),
    )
    assert aggregates and not any("user_id" in aggregate for aggregate in aggregates)


def test_dimension_slices_have_unique_key(spark, awkward):
    slices_df = QUERIES["tag_dimension"](spark, awkward)
    assert (
        slices_df.count()
        == slices_df.dropDuplicates(
            ["event_date", "dimension", "dimension_value"]
        ).count()
    )


def test_both_detectors_share_one_shuffle(spark, sample):
    assert (
        physical_plan(QUERIES["alert_backtest"](spark, sample)).count(
            "hashpartitioning(metric"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "user_day_facts",
        "slice_alerts",
        "alert_poll_replay",
        "experiment_scorecard",
        "cumulative_test",
    ],
)
def test_plan_avoids_python_udfs_single_partitions_and_nested_loop_joins(
    spark, sample, name
):
    plan = physical_plan(QUERIES[name](spark, sample))
    assert not re.search(
        "EvalPython|InPandas|InArrow|SinglePartition|NestedLoop|Cartesian", plan
    )


def test_exact_and_approximate_counts_share_scans(spark, sample):
    assert (
        len(
            scanned_columns(
                physical_plan(QUERIES["daily_estimate_audit"](spark, sample))
            )
        )
        == 3
    )


def test_quality_audit_scans_each_log_once(spark, sample):
    assert (
        len(scanned_columns(physical_plan(QUERIES["log_quality_audit"](spark, sample))))
        == 2
    )


def test_cube_aggregates_users_before_expanding_grouping_sets(spark, awkward):
    grouping_keys = re.findall(
        r"Keys .*subset.*", physical_plan(QUERIES["profile_cube"](spark, awkward))
    )
    assert grouping_keys and not any("user_id" in key for key in grouping_keys)
