"""Tests that compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, length, lit, make_dt_interval

from feedgauge.functions.clock import DateRange, timestamp_lit
from feedgauge.jobs.reports import send_feed_report
from feedgauge.jobs.slices import load_daily_slices
from feedgauge.jobs.summaries import store_audience_sketches
from feedgauge.operators import approximate
from feedgauge.plans import (
    approximate as queries,
    common_sql,
    engagement_sql,
    experiments_sql,
    reports_sql,
)
from tests.support import (
    NOON,
    assert_same_rows,
    feed_row,
    log_paths,
    message_row,
    read_rows,
    records,
    run_sql,
    sorted_tuples,
    write_dataset,
)


def values_by_key(result, keys, value_col):
    rows = sorted_tuples(result, *keys, value_col)
    values = {row[:-1]: row[-1] for row in rows}
    assert len(values) == len(rows)
    return values


def assert_estimates(result, expected, keys, approx_cols, exact_cols=()):
    result = result.toArrow()
    for name in approx_cols:
        assert values_by_key(result, keys, name) == pytest.approx(
            values_by_key(expected, keys, name), rel=0.04
        )
    for name in exact_cols:
        assert values_by_key(result, keys, name) == values_by_key(expected, keys, name)


def assert_percentiles(rows, groups, scale, tolerance):
    assert {row[:2] for row in rows} == groups.keys()
    for *group, level, n, value in rows:
        values = sorted(groups[tuple(group)])
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        rank_tolerance = tolerance * n + 1
        assert n == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance <= n * level / scale <= max_rank + rank_tolerance
        )


def test_daily_users(spark, data_dir):
    slices_sql = f"""{common_sql.unpivot_non_null_dimensions("feed_actions")} UNION ALL SELECT *, 'all', 'all' FROM feed_actions"""
    exact_sql = f"""
        SELECT time::DATE AS date, dimension, dimension_value, count(DISTINCT user_id) AS users, count(*) AS actions
        FROM ({slices_sql}) WHERE {common_sql.HAS_USER_AND_TIME} GROUP BY ALL"""
    keys = ["date", "dimension", "dimension_value"]
    actual_df = queries.approx_daily_users(spark, data_dir)
    assert_estimates(
        actual_df, run_sql(data_dir, exact_sql), keys, ["users"], ["actions"]
    )


def test_user_contacts(spark, data_dir):
    single_profile_sql = (
        "(SELECT * REPLACE (0 AS os, 0 AS gender, 0 AS age) FROM main.message_actions)"
    )
    expected = run_sql(
        data_dir,
        f"WITH message_actions AS {single_profile_sql} {engagement_sql.USER_MESSAGE_DAILY_SQL}",
    )
    approx_cols = ["users_sent", "users_received"]
    exact_cols = ["messages_sent", "messages_received"]
    actual_df = queries.approx_user_contacts(spark, data_dir)
    assert_estimates(
        actual_df, expected, ["event_date", "user_id"], approx_cols, exact_cols
    )


def test_user_contacts_across_cardinalities(spark):
    sizes = [1, 30, 5000, 140_000, 170_000, 600_000]
    size_col = explode(F.filter(lit(sizes), lambda size: col("id") < size)).alias(
        "size"
    )
    sent_df = spark.range(max(sizes)).select(
        size_col, col("id").alias("receiver_id"), timestamp_lit(NOON).alias("time")
    )
    messages_df = sent_df.withColumns(
        {"user_id": -col("size"), **dict.fromkeys(("os", "gender", "age"), lit(None))}
    )
    actual = dict(
        sorted_tuples(
            approximate.approx_user_contacts(messages_df).where("user_id < 0"),
            "user_id",
            "users_sent",
        )
    )
    assert actual == pytest.approx({-size: size for size in sizes}, rel=0.02)
    assert [size for size in sizes if actual[-size] == size] == sizes[:3]
    redelivered_df = approximate.approx_user_contacts(
        messages_df.union(messages_df.where("receiver_id % 9 = 0"))
    )
    assert (
        dict(
            sorted_tuples(redelivered_df.where("user_id < 0"), "user_id", "users_sent")
        )
        == actual
    )


def test_estimate_audit_lists_every_published_count(spark, data_dir):
    slices_sql = f"""
        SELECT event_date AS date, dimension, dimension_value, users_sent, users_received
        FROM ({engagement_sql.ALL_SLICES})"""
    exact_sql = f"""
        SELECT *, exact AS estimate FROM (
            SELECT * FROM (UNPIVOT ({slices_sql}) ON users_sent, users_received INTO NAME measure VALUE exact)
            UNION ALL SELECT date, 'all', 'all', 'users', users FROM ({reports_sql.DAILY_FEED_KPIS_SQL}))"""
    keys = ["date", "dimension", "dimension_value", "measure"]
    actual_df = queries.daily_estimate_audit(spark, data_dir)
    assert_estimates(
        actual_df, run_sql(data_dir, exact_sql), keys, ["estimate"], ["exact"]
    )


def test_daily_jobs_approximate_only_when_enabled(spark, tmp_path):
    users = range(30_000)
    run_date = NOON.date() + timedelta(1)
    tables = {
        "feed_actions": map(feed_row, users),
        "message_actions": [message_row(-1, user) for user in users],
    }
    feed_path, messages_path = log_paths(write_dataset(tmp_path / "data", **tables))

    def run_daily_jobs(**options):
        slices_df = load_daily_slices(
            spark,
            feed_path,
            messages_path,
            str(tmp_path / "slices"),
            run_date,
            **options,
        )
        report_df = send_feed_report(
            spark, feed_path, str(tmp_path / "outbox"), run_date, **options
        )
        return [slices_df.first()["users_sent"], report_df.first()["users"]]

    assert run_daily_jobs() == [len(users)] * 2
    assert all(
        0 < abs(estimate / len(users) - 1) < 0.03
        for estimate in run_daily_jobs(approximate=True)
    )


def test_rolling_users(spark, data_dir):
    expected = run_sql(data_dir, reports_sql.EXACT_ROLLING_USERS)
    actual_df = queries.approx_rolling_users(spark, data_dir)
    assert_estimates(actual_df, expected, ["service", "window_days", "date"], ["users"])


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for user, day, service in sorted_tuples(
        run_sql(data_dir, reports_sql.USER_SERVICE_DAYS)
    ):
        audiences[day, service].add(user)
    rows = sorted(sorted_tuples(queries.approx_audience_overlap(spark, data_dir)))
    assert [(row[:2], row[2:4]) for row in rows] == list(
        combinations(sorted(audiences), 2)
    )
    for row in rows:
        first = audiences[row[:2]]
        second = audiences[row[2:4]]
        assert row[4:] == pytest.approx(
            (len(first | second), len(first & second)), abs=0.04 * len(first | second)
        )


def test_large_audiences_have_bounded_error_and_sketch_size(spark):
    """Three days have 200,000 users each, with a 50% overlap between consecutive days."""
    day = floor(col("id") / 200_000)
    time = lit("2022-11-01").cast("timestamp_ntz") + make_dt_interval(day.cast("int"))
    feed_df = spark.range(600_000).select(
        (col("id") - 100_000 * day).alias("user_id"), time.alias("time")
    )
    sketches_df = approximate.audience_sketches(feed_df, feed_df.limit(0))
    assert max(sorted_tuples(sketches_df.select(length("sketch")))) < (17_000,)
    weekly_df = approximate.rolling_users(sketches_df).where(
        "service = 'any' AND window_days = 7"
    )
    assert [users for (users,) in sorted_tuples(weekly_df, "users")] == pytest.approx(
        [2e5, 3e5, 4e5], rel=0.03
    )
    overlaps = [
        row[4:] for row in sorted_tuples(approximate.audience_overlap(sketches_df))
    ]
    assert overlaps == [
        pytest.approx(pair, abs=1e4) for pair in [(3e5, 1e5), (4e5, 0), (3e5, 1e5)]
    ]


def test_rerun_keeps_one_sketch_per_date_and_service(spark, awkward, tmp_path):
    expected = approximate.rolling_users(
        store_audience_sketches(spark, *log_paths(awkward), str(tmp_path))
    ).toArrow()
    rerun_df = store_audience_sketches(
        spark, *log_paths(awkward), str(tmp_path), DateRange(NOON.date(), NOON.date())
    )
    assert rerun_df.count() == rerun_df.select("date", "service").distinct().count()
    assert_same_rows(approximate.rolling_users(rerun_df), expected)


def test_unit_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for unit in records(run_sql(data_dir, experiments_sql.units(common_sql.TEST_WEEK))):
        for metric in ("views", "likes", "ctr"):
            if unit[metric] is not None:
                groups[unit["exp_group"], metric].append(unit[metric])
    assert_percentiles(
        sorted_tuples(queries.approx_unit_quantiles(spark, data_dir)),
        groups,
        100,
        0.001,
    )


def test_arrival_delays(spark, data_dir):
    groups = defaultdict(list)
    for name, table in (("feed", "feed_actions"), ("messages", "message_actions")):
        for row in read_rows(data_dir, table):
            if row["time"]:
                groups[name, row["time"].date()].append(
                    (row["received_at"] - row["time"]) // timedelta(seconds=1)
                )
    assert_percentiles(
        sorted_tuples(queries.approx_arrival_delays(spark, data_dir)),
        groups,
        1000,
        0.0005,
    )
