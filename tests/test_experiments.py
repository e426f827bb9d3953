import random
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedgauge.jobs.experiments import run_linearized_test
from feedgauge.operators import experiments, histograms, ranking, units, welch
from feedgauge.plans import experiments as queries, experiments_sql
from feedgauge.plans.inputs import TEST_WEEK, TESTED_PAIRS
from feedgauge.sources.schemas import DOUBLE, EXPERIMENTS_SCHEMA, INT, STRING, columns
from tests.support import (
    assert_same_rows,
    make_feed_df,
    feed_row,
    make_df,
    log_paths,
    run_sql,
    sorted_tuples,
    make_units_df,
)


def make_scored_units_df(spark, control, treatment):
    rows = [
        (arm, value)
        for arm, values in ((1, control), (2, treatment))
        for value in values
    ]
    return make_df(spark, rows, columns(exp_group=INT, score=DOUBLE))


@pytest.mark.parametrize(
    ("control", "treatment", "expected"),
    [
        (
            [1, 2, 3, 4, 5, None],
            [2, 4, 6, 8, 10],
            (5, 5, 3, 1.897367, 5.882353, 0.107531),
        ),
        ([1, 1], [1, 3], (2, 2, 1, 1, 1, 0.5)),
        ([1], [2, 4], (1, 2, 2, None, None, None)),
        ([0.1] * 7, [0.3] * 9, (7, 9, 0.2, None, None, None)),
        ([], [2, 4], (0, 2, None, None, None, None)),
    ],
)
def test_welch_ttest(spark, control, treatment, expected):
    comparison_df = units.compare_arms(
        make_scored_units_df(spark, control, treatment), [(1, 2)]
    )
    (actual,) = sorted_tuples(welch.welch_ttest(comparison_df, "score"))
    assert actual == pytest.approx(expected, abs=1e-6)


def test_holm_adjusts_ties_equally_and_skips_nulls(spark):
    p_values_df = make_df(
        spark,
        [("a", p) for p in (0.01, 0.01, 0.011, 0.6, 0.7, None)],
        columns(k=STRING, p_value=DOUBLE),
    )
    adjusted = dict(
        sorted_tuples(welch.with_holm(p_values_df, ["k"]), "p_value", "p_adjusted")
    )
    assert adjusted == pytest.approx(
        {0.01: 0.05, 0.011: 0.05, 0.6: 1, 0.7: 1, None: None}
    )


def test_linearize_uses_pooled_control_ctr(spark):
    comparison_df = units.compare_arms(
        make_units_df(spark, {1: [(1, 4), (3, 6)], 2: [(2, 4), (6, 10)]}), [(1, 2)]
    )
    linearized_df = units.linearize(comparison_df, units.ARM_PAIR, comparisons=1)
    assert sorted_tuples(linearized_df, "control_ctr", "linearized_likes") == [
        (0.4, -0.6),
        (0.4, 0.4),
        (0.4, 0.6),
        (0.4, 2.0),
    ]


def test_arm_compared_with_itself_shows_no_effect(spark):
    feed_df = make_feed_df(
        spark, [feed_row(1), feed_row(2), feed_row(2), feed_row(2, "like")]
    )
    registry_df = make_df(
        spark,
        [(1, None, date(2022, 11, 1), date(2022, 11, 30), 1, 1)],
        EXPERIMENTS_SCHEMA,
    )
    assert units.experiment_units(feed_df, registry_df).count() == 2
    scorecard_df = experiments.experiment_scorecard(feed_df, registry_df)
    assert (
        sorted_tuples(
            scorecard_df, "users_control", "users_treatment", "difference", "p_value"
        )
        == [(2, 2, 0, 1)] * 4
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-4, 9) for _ in range(3000)],
        "tied": [rng.choice([0.0, -0.0, 0.0, 0.5, 1.0]) for _ in range(1002)],
        "single": [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values_df = make_df(spark, rows, columns(name=STRING, value=DOUBLE))
    frequencies_df = values_df.groupBy("name", "value").agg(
        count("*").alias("frequency")
    )
    fractions = {"a": 0.0, "b": 0.25, "c": 0.601, "d": 1.0}
    for name, n, *actual in sorted_tuples(
        ranking.exact_quantiles(frequencies_df, ["name"], fractions)
    ):
        assert (n, actual) == (
            len(groups[name]),
            pytest.approx(np.quantile(groups[name], list(fractions.values()))),
        )


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0, 0.25, 0.5, 1, None], [1, 1, 1, 1]),
        ([0, 0, 1], [2, 0, 0, 1]),
        ([0.3, 0.3], [2]),
        ([None], []),
    ],
)
def test_bins_include_lower_bound_and_last_bin_includes_upper_bound(
    spark, values, counts
):
    p_values_df = make_df(
        spark, [(value,) for value in values], columns(p_value=DOUBLE)
    )
    assert sorted_tuples(
        histograms.pvalue_histogram(p_values_df, bins=4), "bin", "replicates"
    ) == list(enumerate(counts, 1))


def test_histogram_zero_fills_empty_arm_and_caps_bin_count_for_outliers(spark):
    histogram_df = histograms.metric_histogram(
        make_scored_units_df(spark, [*range(20), 1e9], []), [(1, 2)], ["score"]
    )
    assert sorted_tuples(
        histogram_df.groupBy("exp_group").agg(count("*"), F.sum("users"))
    ) == [(1, 1000, 21), (2, 1000, 0)]


def test_linearized_test_writes_histograms_idempotently(spark, awkward, tmp_path):
    for _ in range(2):
        run_linearized_test(
            spark, log_paths(awkward)[0], str(tmp_path), TEST_WEEK, TESTED_PAIRS
        )
    stored_df = spark.read.parquet(f"{tmp_path}/metric_histogram").drop(
        "run", "treatment_arm"
    )
    assert_same_rows(stored_df, run_sql(awkward, experiments_sql.METRIC_HISTOGRAM_SQL))


def test_results_are_unchanged_with_zero_broadcast_threshold(spark, awkward):
    with patch("feedgauge.cluster.BROADCAST_ROWS", 0):
        assert_same_rows(
            queries.arm_crossovers(spark, awkward),
            run_sql(awkward, experiments_sql.ARM_CROSSOVERS_SQL),
        )
        linearized_df = queries.linearized_likes(spark, awkward)
        assert_same_rows(
            linearized_df, run_sql(awkward, experiments_sql.LINEARIZED_LIKES_SQL)
        )
