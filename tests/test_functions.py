import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from feedgauge.functions import (
    clock,
    distributions,
    labels,
    measures,
    moments,
    sketches,
)


def evaluate_expression(spark, expression):
    return (
        spark.range(1).select(expression.alias("value")).toArrow()["value"][0].as_py()
    )


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    dst_gap_ts = clock.timestamp_lit(datetime(2022, 3, 13, 2, 44, 59, 999999))
    assert evaluate_expression(spark, clock.bucket_start(dst_gap_ts)) == datetime(
        2022, 3, 13, 2, 30
    )
    assert (
        evaluate_expression(
            spark,
            clock.seconds_between(clock.timestamp_lit(date(2022, 3, 13)), dst_gap_ts),
        )
        == 2 * 3600 + 44 * 60 + 59
    )
    assert evaluate_expression(spark, clock.to_utc_instant(dst_gap_ts)) == datetime(
        2022, 3, 13, 2, 44, 59, tzinfo=UTC
    )
    assert evaluate_expression(spark, clock.relative_day(dst_gap_ts, -1)) == date(
        2022, 3, 12
    )


def test_negative_delays_are_rounded_down(spark):
    start = clock.timestamp_lit(datetime(2022, 1, 1, 0, 0, 0, 1))
    end = clock.timestamp_lit(date(2022, 1, 1))
    assert evaluate_expression(spark, clock.seconds_between(start, end)) == -1


def test_bucket_start_is_inclusive():
    assert clock.open_bucket_start(datetime(2022, 11, 15, 20, 14, 59)) == datetime(
        2022, 11, 15, 20
    )
    assert clock.open_bucket_start(datetime(2022, 11, 15, 20, 15)) == datetime(
        2022, 11, 15, 20, 15
    )


def test_timestamp_lit_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        clock.timestamp_lit(datetime(2022, 1, 1, tzinfo=UTC))


def test_undefined_ratios_are_null(spark):
    assert evaluate_expression(spark, measures.safe_divide(lit(1), lit(0))) is None
    assert (
        evaluate_expression(spark, measures.relative_deviation(lit(1), lit(0))) is None
    )
    assert (
        evaluate_expression(spark, measures.relative_deviation(lit(3), lit(4))) == 0.25
    )


@pytest.mark.parametrize(
    ("value", "style", "text"),
    [
        (1234, "count", "1234"),
        (0.125, "decimal", "0.13"),
        (0.45, "percent", "45.00%"),
        (0.20857, "three_digits", "0.209"),
        (0.25, "four_digits", "0.2500"),
        (None, "decimal", "n/a"),
    ],
)
def test_format_metric_styles(spark, value, style, text):
    assert evaluate_expression(spark, labels.format_metric(lit(value), style)) == text


@pytest.mark.parametrize(
    ("t", "dof", "expected"),
    [
        (1.0, 1.0, 0.5),
        (-2.0, 2.0, 1 - 2 / math.sqrt(6)),
        (0.0, 7.5, 1.0),
        (1e6, 1.0, 2 / math.pi * math.atan(1e-6)),
        (1e-4, 1e9, math.erfc(1e-4 / math.sqrt(2))),
        (1.96, 1e9, math.erfc(1.96 / math.sqrt(2))),
    ],
)
def test_student_t_p_values_match_closed_forms(spark, t, dof, expected):
    assert evaluate_expression(
        spark, distributions.student_t_p_value(lit(t), lit(dof))
    ) == pytest.approx(expected)


def test_p_values_are_null_for_null_statistic(spark):
    null_statistic = lit(None).cast("double")
    assert (
        evaluate_expression(
            spark, distributions.student_t_p_value(null_statistic, lit(3.0))
        )
        is None
    )
    assert (
        evaluate_expression(spark, distributions.normal_p_value(null_statistic)) is None
    )


def test_poisson_samples_match_expected_frequencies(spark):
    num_samples = 200_000
    weight = distributions.poisson_from_uniform(distributions.seeded_uniform(5, "id"))
    counts = dict(spark.range(num_samples).groupBy(weight).count().collect())
    for k in range(5):
        assert counts[k] / num_samples == pytest.approx(
            math.exp(-1) / math.factorial(k), abs=0.004
        )


def test_constant_values_have_zero_variance_across_partitions(spark):
    values_df = spark.range(1001, numPartitions=7).select(
        when(col("id") >= 0, 0.1).alias("value")
    )
    assert (
        values_df.select(moments.summarize(col("value"))["variance"]).first()[0] == 0.0
    )


def test_residual_summary_preserves_precision_with_large_outlier(spark):
    pairs = [
        (2_000_000_000, 10_000_000_000),
        *((likes, 5 * likes + likes % 3) for likes in range(200)),
    ]
    sums_df = spark.createDataFrame(pairs, "y long, x long").select(
        moments.pair_sums("y", "x", lit(1)).alias("sums")
    )
    (summary,) = sums_df.select(
        moments.residual_summary(col("sums"), lit(0.21))
    ).first()
    residuals = np.array([y - 0.21 * x for y, x in pairs])
    assert tuple(summary) == pytest.approx(
        (len(pairs), residuals.mean(), residuals.var(ddof=1)), rel=1e-10
    )


def test_approx_distinct_count_is_invariant_to_order_partitioning_and_duplicates(spark):
    ids_df = spark.range(60_000, numPartitions=1)
    variants = [
        ids_df,
        ids_df.orderBy(desc("id")).coalesce(1),
        ids_df.repartition(40),
        ids_df.union(ids_df).repartition(3),
    ]
    estimates = {
        df.select(sketches.distinct_count("id", approximate=True)).first()[0]
        for df in variants
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(60_000, rel=0.03)
