"""Test resampling for reproducibility and agreement with reference NumPy simulations."""

from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from feedgauge.jobs.experiments import run_aa_test, run_ab_test
from feedgauge.operators import bootstrap, subsampling
from feedgauge.plans import common_sql, experiments_sql, resampling as queries
from feedgauge.plans.inputs import MAIN_PAIR, TEST_WEEK, AA_TEST_ARMS, UNTREATED_WEEK
from tests.support import (
    assert_same_rows,
    log_paths,
    records,
    run_sql,
    sorted_tuples,
    make_units_df,
)


def ks_statistic(sample_a, sample_b):
    """Return the two-sample Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs."""
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def read_units(data_dir, period):
    return run_sql(
        data_dir, f"{experiments_sql.units(period)} ORDER BY ALL"
    ).to_pandas()


def members(samples):
    sampled_users = defaultdict(list)
    for replicate, arm, user_id in sorted_tuples(
        samples, "replicate", "exp_group", "user_id"
    ):
        sampled_users[arm, replicate].append(user_id)
    return sampled_users


def make_two_arm_df(spark, size_a, size_b):
    return make_units_df(
        spark,
        {
            2: [(n % 5, 9) for n in range(size_a)] + [(1, 0)],
            3: [(n % 5, 9) for n in range(size_b)],
        },
    )


def test_subsample_pairs_are_uniformly_distributed(spark):
    """Cover both sampling paths: rejection sampling (2 of 5) and shuffling (2 of 3)."""
    population = subsampling.build_population(make_two_arm_df(spark, 5, 3), (2, 3))
    replicates = 9000
    samples = members(subsampling.repeated_subsamples(population, 2, replicates))
    outcomes = Counter(
        (*samples[2, replicate], *samples[3, replicate])
        for replicate in range(1, replicates + 1)
    )
    assert set(outcomes) == {
        (*a, *b) for a in combinations(range(5), 2) for b in combinations(range(3), 2)
    }
    expected = replicates / 30
    assert (
        sum((observed - expected) ** 2 / expected for observed in outcomes.values())
        < 66
    )


def test_subsamples_are_independent_of_partitioning_and_join_strategy(spark):
    units_df = make_two_arm_df(spark, 300, 200)

    def draw_samples(df):
        return subsampling.repeated_subsamples(
            subsampling.build_population(df, (2, 3)), replicates=60
        ).toArrow()

    with patch.object(subsampling, "UNITS_PER_BLOCK", 16):
        baseline = draw_samples(units_df.coalesce(1))
        with patch("feedgauge.cluster.BROADCAST_ROWS", 0):
            assert_same_rows(
                draw_samples(units_df.orderBy(desc("user_id")).repartition(5)), baseline
            )
    assert {len(set(users)) for users in members(baseline).values()} == {100}
    assert len(set(sorted_tuples(baseline, "exp_group", "user_id"))) == 500


@pytest.mark.parametrize(
    ("sizes", "requested"), [((9, 1), None), ((0, 9), None), ((9, 4), 5), ((9, 9), 1)]
)
def test_invalid_sample_size_raises(spark, sizes, requested):
    with pytest.raises(ValueError, match="sample"):
        subsampling.repeated_subsamples(
            subsampling.build_population(make_two_arm_df(spark, *sizes), (2, 3)),
            requested,
        )


def test_aa_false_positive_rate_is_near_five_percent(spark):
    pvalues_df = subsampling.aa_pvalues(
        subsampling.build_population(make_two_arm_df(spark, 5000, 5000), (2, 3)),
        50,
        6000,
    )
    assert sorted_tuples(subsampling.aa_false_positive_rate(pvalues_df)) == [
        (6000, pytest.approx(0.05, abs=0.012))
    ]


def test_subsample_overlap_matches_independent_draws(spark, sample):
    arm_sizes = (
        read_units(sample, common_sql.PRE_PERIOD_WEEK).dropna().exp_group.value_counts()
    )
    size = min(arm_sizes[2], arm_sizes[3]) // 2
    samples = members(queries.repeated_subsamples(spark, sample))
    assert len(samples) == 400 and {len(set(users)) for users in samples.values()} == {
        size
    }
    for arm in AA_TEST_ARMS:
        overlaps = [
            len(set(samples[arm, i]) & set(samples[arm, i + 1])) for i in range(1, 200)
        ]
        assert np.mean(overlaps) == pytest.approx(
            size * size / arm_sizes[arm], rel=0.03
        )


def test_aa_test_matches_numpy_simulation(spark, data_dir, tmp_path):
    units = read_units(data_dir, common_sql.PRE_PERIOD_WEEK).dropna()
    rng = np.random.default_rng(0)
    arms = [units.ctr[units.exp_group == arm].to_numpy() for arm in AA_TEST_ARMS]
    size = min(map(len, arms)) // 2
    a, b = (
        rng.permuted(np.tile(values, (20_000, 1)), axis=1)[:, :size] for values in arms
    )
    simulated_t = (b.mean(1) - a.mean(1)) / np.sqrt(
        (a.var(1, ddof=1) + b.var(1, ddof=1)) / size
    )
    results = queries.aa_pvalues(spark, data_dir).toPandas()
    assert sorted(results.replicate) == list(range(1, 10_001))
    assert ks_statistic(results.t, simulated_t) < 0.025

    summary_df = run_aa_test(
        spark, log_paths(data_dir)[0], str(tmp_path), UNTREATED_WEEK, AA_TEST_ARMS
    )
    assert sorted_tuples(summary_df) == [
        (*map(len, arms), size, 10_000, (results.p_value <= 0.05).mean())
    ]
    histogram = (
        spark.read.parquet(f"{tmp_path}/pvalue_histogram").orderBy("bin").toPandas()
    )
    counts, edges = np.histogram(results.p_value, bins=40)
    assert list(histogram.replicates) == list(counts) and list(
        histogram.bin_high
    ) == pytest.approx(edges[1:])


def simulated_bootstrap(data_dir):
    """Return each arm's per-unit likes and views, and their totals using one Poisson weight per unit and replicate."""
    units = read_units(data_dir, common_sql.TEST_WEEK)
    rng = np.random.default_rng(0)
    arms = {
        arm: units.loc[units.exp_group == arm, ["likes", "views"]].to_numpy()
        for arm in MAIN_PAIR
    }
    return arms, {
        arm: (rng.poisson(1, (20_000, len(counts))) @ counts).T
        for arm, counts in arms.items()
    }


def test_bootstrap_replicates_match_per_unit_poisson_simulation(spark, data_dir):
    actual = (
        queries.bootstrap_ctr(spark, data_dir)
        .toPandas()
        .pivot(index="replicate", columns="exp_group")
    )
    assert list(actual.index) == list(range(1, 2001))
    histogram = queries.bootstrap_histogram(spark, data_dir).orderBy("bin").toPandas()
    for arm, (likes, views) in simulated_bootstrap(data_dir)[1].items():
        for metric, simulated in {
            "weighted_likes": likes,
            "weighted_views": views,
            "ctr": likes / views,
        }.items():
            assert ks_statistic(actual[metric][arm], simulated) < 0.05
        bins = max(
            len(np.histogram_bin_edges(actual.ctr[arm], rule)) - 1
            for rule in ("sturges", "fd")
        )
        assert list(histogram.replicates[histogram.exp_group == arm]) == list(
            np.histogram(actual.ctr[arm], bins)[0]
        )
    assert abs(actual.ctr[1].corr(actual.ctr[2])) < 0.1


def test_ab_test_matches_numpy_simulation(spark, sample, tmp_path):
    arms, simulated = simulated_bootstrap(sample)
    differences = np.divide(*simulated[2]) - np.divide(*simulated[1])
    (actual,) = records(
        run_ab_test(spark, log_paths(sample)[0], str(tmp_path), TEST_WEEK, MAIN_PAIR)
    )
    assert (actual["users_control"], actual["users_treatment"]) == (
        len(arms[1]),
        len(arms[2]),
    )
    assert (actual["ctr_control"], actual["ctr_treatment"]) == tuple(
        np.divide(*arms[arm].sum(0)) for arm in MAIN_PAIR
    )
    assert actual["mean_difference"] == pytest.approx(
        differences.mean(), abs=0.1 * differences.std()
    )
    assert (differences < actual["ci_low"]).mean() == pytest.approx(0.025, abs=0.015)
    assert (differences < actual["ci_high"]).mean() == pytest.approx(0.975, abs=0.015)
    assert actual["share_above_zero"] == pytest.approx(
        (differences > 0).mean(), abs=0.04
    )
    for table, count_col, expected in (
        ("user_ctr", "users", len(arms[2])),
        ("bootstrap", "replicates", 2000),
    ):
        totals_df = (
            spark.read.parquet(f"{tmp_path}/{table}_histogram")
            .groupBy("exp_group")
            .sum(count_col)
        )
        assert dict(sorted_tuples(totals_df))[2] == expected


def test_bootstrap_depends_on_seed_but_not_partitioning(spark):
    units_df = make_units_df(
        spark, {1: [(n % 7, n % 11) for n in range(400)], 2: [(3, 0)]}
    )
    baseline_df = bootstrap.bootstrap_ctr(units_df.coalesce(1), 50)
    assert sorted_tuples(
        bootstrap.bootstrap_ctr(units_df.repartition(5), 50)
    ) == sorted_tuples(baseline_df)
    assert sorted_tuples(
        bootstrap.bootstrap_ctr(units_df, 50, seed=-1)
    ) != sorted_tuples(baseline_df)
    assert set(sorted_tuples(baseline_df.where("exp_group = 2"), "ctr")) == {(None,)}
    assert sorted_tuples(bootstrap.compare_bootstrap(baseline_df, 1, 2)) == [
        (None,) * 4
    ]


def test_poisson_weights_are_independent_with_mean_and_variance_one(spark, sample):
    weights = (
        queries.poisson_weights(spark, sample)
        .select("exp_group", "user_id", "replicate", "weight")
        .toPandas()
    )
    matrix = weights.pivot(
        index=["exp_group", "user_id"], columns="replicate", values="weight"
    ).to_numpy()
    assert matrix.shape[1] == 2000
    assert (matrix.mean(), matrix.var()) == pytest.approx((1, 1), abs=0.02)
    assert [
        matrix.sum(axis).var() / matrix.shape[axis] for axis in (0, 1)
    ] == pytest.approx([1, 1], abs=0.3)


def test_poisson_weights_are_parallelized_and_independent_of_partitioning(spark):
    units_df = make_units_df(spark, {1: [(1, 2)] * 100, 2: [(0, 3)] * 100}).coalesce(1)
    weights_df = bootstrap.poisson_weights(units_df, replicates=20)
    partition_sizes = [
        row_count
        for _, row_count in weights_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < sum(partition_sizes) / 4
    with patch.object(bootstrap, "spread", lambda df, *keys: df):
        assert_same_rows(weights_df, bootstrap.poisson_weights(units_df, replicates=20))
