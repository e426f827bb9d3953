"""Test fitted models against brute-force optima, injected effects and holdout weeks."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, lit

from feedgauge.functions.clock import timestamp_lit
from feedgauge.models.churn import churn_risk
from feedgauge.models.fitting import fit_logistic
from feedgauge.models.forecast import bucket_forecast
from feedgauge.models.mixture import ctr_mixture
from feedgauge.models.segments import harmed_segment_search
from feedgauge.models.shrinkage import fit_beta_prior
from feedgauge.models.uplift import like_uplift_model
from feedgauge.plans import common_sql, experiments_sql, models as queries, reports_sql
from feedgauge.plans.inputs import POST_PERIOD_WEEK, TEST_WEEK
from feedgauge.sources.readers import scan_logs
from feedgauge.sources.schemas import EXPERIMENTS_SCHEMA
from tests.support import (
    assert_same_rows,
    make_feed_df,
    feed_row,
    make_df,
    log_paths,
    make_message_df,
    message_row,
    read_rows,
    records,
    run_sql,
    sorted_tuples,
    make_units_df,
)

log_gamma = np.vectorize(math.lgamma)


def read_logs_before_following_week(spark, data_dir):
    return [
        log_df.where(col("time") < timestamp_lit(POST_PERIOD_WEEK.first))
        for log_df in scan_logs(spark, *log_paths(data_dir))
    ]


def test_logistic_fit_recovers_coefficients_regardless_of_partitioning(spark):
    x = col("id") / 10
    training_df = spark.range(20, numPartitions=3).select(
        lit(1).alias("one"),
        x.alias("x"),
        lit(100).alias("trials"),
        (100 / (1 + exp(1 - x))).alias("successes"),
    )
    for num_partitions in (1, 7):
        assert fit_logistic(
            training_df.repartition(num_partitions), ["one", "x"], 1e-9
        ) == pytest.approx([-1, 1], abs=1e-5)


def test_outlier_trim_matches_per_user_reference(spark, data_dir):
    expected = []
    for service, table in (("feed", "feed_actions"), ("messages", "message_actions")):
        inlier_counts, iteration = (
            Counter(
                row["user_id"]
                for row in read_rows(data_dir, table)
                if row["user_id"] is not None
            ),
            1,
        )
        while True:
            log_counts = np.log(list(inlier_counts.values()))
            outlier_ids = [
                user_id
                for user_id, log_count in zip(inlier_counts, log_counts)
                if log_count > log_counts.mean() + 3 * log_counts.std() + 1e-9
            ]
            if not outlier_ids:
                break
            expected += [
                (service, user_id, inlier_counts.pop(user_id), iteration)
                for user_id in outlier_ids
            ]
            iteration += 1
        expected += [
            (service, user_id, action_count, None)
            for user_id, action_count in inlier_counts.items()
        ]
    assert sorted(sorted_tuples(queries.outlier_user_trim(spark, data_dir))) == sorted(
        expected
    )


def mixture_log_likelihood(likes, views, share_low, rate_low, rate_high):
    log_likelihoods = [
        likes * np.log(rate) + (views - likes) * np.log1p(-rate)
        for rate in (rate_low, rate_high)
    ]
    return np.logaddexp(
        np.log(share_low) + log_likelihoods[0],
        np.log1p(-share_low) + log_likelihoods[1],
    ).mean()


def assert_best_mixture(fit, counts):
    likes, views = np.array(
        [(min(likes, views), views) for likes, views in counts if views]
    ).T
    share_low = fit["share_low"]
    rate_low = fit["rate_low"]
    rate_high = fit["rate_high"]
    assert (
        fit["users"] == len(views)
        and 0 <= share_low <= 1
        and 0 <= rate_low <= rate_high <= 1
    )
    assert fit["mean_log_likelihood"] == pytest.approx(
        mixture_log_likelihood(likes, views, share_low, rate_low, rate_high), abs=1e-9
    )
    top_viewer_rates = np.clip((likes / views)[np.argsort(views)[-3:]], 1e-9, 1 - 1e-9)
    rates = [1e-9, *np.arange(0.02, 0.6, 0.02), 0.8, 1 - 1e-9, *top_viewer_rates]
    grid = product([0.01, 0.1, 0.2, 0.3, 0.4, 0.5], rates, rates)
    assert (
        fit["mean_log_likelihood"]
        > max(mixture_log_likelihood(likes, views, *params) for params in grid) - 1e-5
    )


def test_mixture_fits_at_least_as_well_as_grid_search(spark, data_dir):
    units = sorted_tuples(
        run_sql(data_dir, experiments_sql.USER_EXPERIMENT_METRICS_SQL),
        "exp_group",
        "likes",
        "views",
    )
    fits = records(queries.ctr_mixture(spark, data_dir))
    assert [fit["exp_group"] for fit in fits] == [1, 2]
    for fit in fits:
        assert_best_mixture(
            fit, [unit[1:] for unit in units if unit[0] == fit["exp_group"]]
        )


EXTREME_ARMS = {
    0: [(0, 5)] * 9,
    1: [(9, 4), (1, 1)],
    2: [(0, 30), (30, 30)] * 5,
    3: [(1, 3)],
    4: [(2, 10)] * 50,
    5: [(n % 4, 20) for n in range(80)]
    + [(n % 9 + 6, 20) for n in range(40)]
    + [(30_000, 10**6), (31_000, 10**6)],
}


def test_mixture_handles_extreme_arms(spark):
    fits = records(
        ctr_mixture(make_units_df(spark, EXTREME_ARMS | {6: [(1, 0)]}), range(8))
    )
    assert [fit["exp_group"] for fit in fits] == list(EXTREME_ARMS)
    for fit in fits:
        assert_best_mixture(fit, EXTREME_ARMS[fit["exp_group"]])


def test_mixture_and_prior_are_invariant_to_partitioning(spark):
    units_df = make_units_df(spark, {5: EXTREME_ARMS[5]})
    original_fit, repartitioned_fit = (
        [*ctr_mixture(df, [5]).first(), *fit_beta_prior(df)]
        for df in (units_df, units_df.repartition(7))
    )
    assert original_fit == pytest.approx(repartitioned_fit, rel=1e-6)


def assert_best_prior(alpha, beta, likes, views):
    def compute_log_likelihood(a, b):
        terms = (
            log_gamma(likes + a)
            + log_gamma(views - likes + b)
            - log_gamma(views + a + b)
        )
        return terms.mean() - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b)

    means = [1e-8, *np.arange(0.1, 0.55, 0.02), 1 / 3, 1 - 1e-8]
    grid = [
        (mean * concentration, (1 - mean) * concentration)
        for mean in means
        for concentration in np.logspace(-5, 7, 25)
    ]
    assert alpha > 0 and beta > 0
    assert (
        compute_log_likelihood(alpha, beta)
        > max(compute_log_likelihood(*params) for params in grid) - 1e-4
    )


def test_shrinkage_prior_fits_at_least_as_well_as_grid_search(spark, data_dir):
    users = queries.ctr_shrinkage(spark, data_dir).toArrow()
    counts_sql = f"SELECT user_id, {common_sql.FEED_COUNTS} FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL"
    expected = run_sql(
        data_dir,
        f"SELECT user_id, views, least(likes, views) AS likes FROM ({counts_sql}) WHERE views > 0",
    )
    assert_same_rows(users.select(["user_id", "views", "likes"]), expected)
    ((alpha, beta),) = set(sorted_tuples(users, "alpha", "beta"))
    likes = users["likes"].to_numpy()
    views = users["views"].to_numpy()
    assert users["smoothed_ctr"].to_numpy() == pytest.approx(
        (likes + alpha) / (views + alpha + beta)
    )
    assert_best_prior(alpha, beta, likes, views)


@pytest.mark.parametrize("arm", EXTREME_ARMS)
def test_beta_prior_handles_extreme_counts(spark, arm):
    counts = [(min(likes, views), views) for likes, views in EXTREME_ARMS[arm]]
    assert_best_prior(
        *fit_beta_prior(make_units_df(spark, {arm: counts})), *np.array(counts).T
    )


def test_uplift_model_maximizes_likelihood(spark, data_dir):
    units_pdf = (
        run_sql(
            data_dir,
            experiments_sql.units(common_sql.TEST_WEEK, keys="os, gender, age,"),
        )
        .to_pandas()
        .dropna()
    )
    units_pdf = units_pdf[units_pdf.exp_group.isin([1, 2])]
    covariates = {
        "ios": units_pdf.os == "iOS",
        "male": units_pdf.gender == 1,
        "age": (units_pdf.age - 25) / 10,
    }
    treated = (units_pdf.exp_group == 2) * 1.0
    terms = {"intercept": treated * 0 + 1, **covariates, "treated": treated}
    terms |= {f"treated_{name}": treated * term for name, term in covariates.items()}
    fit = records(queries.like_uplift_model(spark, data_dir))
    assert [(row["term"], row["trials"]) for row in fit] == [
        (term, units_pdf.views.sum()) for term in terms
    ]
    probabilities = 1 / (
        1 + np.exp(-sum(terms[row["term"]] * row["coefficient"] for row in fit))
    )
    residuals = (
        np.minimum(units_pdf.likes, units_pdf.views) - units_pdf.views * probabilities
    )
    assert [(residuals * term).sum() for term in terms.values()] == pytest.approx(
        [0] * 8, abs=1e-3
    )


def test_uplift_model_stays_finite_under_perfect_separation(spark):
    feed_df = make_feed_df(
        spark,
        [
            feed_row(1),
            feed_row(2, exp_group=2),
            *[feed_row(2, "like", exp_group=2)] * 2,
        ],
    )
    fit = dict(sorted_tuples(like_uplift_model(feed_df, 1, 2), "term", "coefficient"))
    control_logit = fit["intercept"] + fit["ios"] + fit["age"] / 2
    assert (
        -100 < control_logit < -15
        and 15
        < control_logit + fit["treated"] + fit["treated_ios"] + fit["treated_age"] / 2
        < 100
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    events_sql = """
        SELECT action || 's' AS metric, time FROM feed_actions UNION ALL SELECT 'messages', time FROM message_actions"""
    counts_table = run_sql(
        data_dir,
        f"SELECT metric, {common_sql.BUCKET} AS ts, count(*) FROM ({events_sql}) GROUP BY ALL",
    )
    counts = Counter({(metric, ts): n for metric, ts, n in sorted_tuples(counts_table)})
    rows = sorted_tuples(queries.bucket_forecast(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 2016
    model_errors, naive_errors = Counter(), Counter()
    for metric, ts, actual, forecast in rows:
        assert actual == counts[metric, ts] and forecast >= 0
        model_errors[metric] += abs(actual - forecast)
        naive_errors[metric] += abs(actual - counts[metric, ts - timedelta(7)])
    assert all(
        model_errors[metric] < 0.85 * naive_errors[metric] for metric in naive_errors
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, data_dir):
    history_only_df = bucket_forecast(
        *read_logs_before_following_week(spark, data_dir), POST_PERIOD_WEEK
    )
    assert_same_rows(
        history_only_df.drop("actual"),
        queries.bucket_forecast(spark, data_dir).drop("actual"),
    )


def test_forecast_trains_on_old_history(spark):
    old_timestamps = [datetime(2022, 6, 1, 12) + timedelta(day) for day in range(14)]
    feed_df = make_feed_df(spark, [feed_row(1, time=ts) for ts in old_timestamps] * 400)
    forecast_df = bucket_forecast(feed_df, make_message_df(spark, []), POST_PERIOD_WEEK)
    noon_views_df = forecast_df.where(
        "metric = 'views' AND hour(ts) = 12 AND minute(ts) = 0"
    )
    assert [value > 300 for (value,) in sorted_tuples(noon_views_df, "forecast")] == [
        True
    ] * 7


def test_churn_risk_ranks_better_than_active_days_and_is_calibrated(spark, sample):
    users_pdf = queries.churn_risk(spark, sample).toPandas()

    def compute_roc_auc(score):
        num_churned = users_pdf.churned.sum()
        return (score.rank()[users_pdf.churned].mean() - (num_churned + 1) / 2) / (
            len(users_pdf) - num_churned
        )

    assert (
        compute_roc_auc(users_pdf.risk) > compute_roc_auc(-users_pdf.active_days) + 0.03
    )
    assert users_pdf.risk.mean() == pytest.approx(users_pdf.churned.mean(), abs=0.03)


def test_churn_labels_use_next_week_without_leaking_into_scores(spark, data_dir):
    users_df = queries.churn_risk(spark, data_dir)
    labels_sql = f"""
        SELECT user_id, (count(*) FILTER (date <= '2022-11-08'))::INTEGER AS active_days,
            max(date) <= '2022-11-08' AS churned
        FROM ({reports_sql.SEGMENTS}) WHERE date BETWEEN '2022-11-02' AND '2022-11-15'
        GROUP BY ALL HAVING active_days > 0"""
    assert_same_rows(users_df.drop("risk"), run_sql(data_dir, labels_sql))
    history_only_df = churn_risk(
        *read_logs_before_following_week(spark, data_dir), TEST_WEEK
    )
    assert sorted_tuples(history_only_df, "user_id", "risk") == sorted_tuples(
        users_df, "user_id", "risk"
    )


def test_segment_search_detects_injected_harm_and_confirms_nothing_in_aa_test(spark):
    """Arm 2 halves the like rate of Android users who previously sent messages. Arms 0 and 1 are untreated."""
    rng = np.random.default_rng(1)
    feed_rows = []
    message_rows = []
    for user_id in range(4500):
        arm = user_id % 3
        os = rng.choice(["iOS", "Android"]).item()
        has_messages = rng.random() < 0.5
        profile = {
            "exp_group": arm,
            "os": os,
            "gender": int(rng.integers(2)),
            "age": int(rng.integers(15, 50)),
        }
        likes = rng.binomial(
            12, 0.15 if (arm, os, has_messages) == (2, "Android", True) else 0.3
        )
        feed_rows += [
            feed_row(user_id, action, **profile)
            for action in ["view"] * 12 + ["like"] * likes
        ]
        message_rows += [message_row(user_id, 1, datetime(2022, 11, 10))] * has_messages
    day = date(2022, 11, 14)
    experiments_df = make_df(
        spark,
        [(1, "harmful", day, day, 1, 2), (2, "idle", day, day, 0, 1)],
        EXPERIMENTS_SCHEMA,
    )
    rules = records(
        harmed_segment_search(
            make_feed_df(spark, feed_rows),
            make_message_df(spark, message_rows),
            experiments_df,
        )
    )
    confirmed_rules = [rule for rule in rules if rule["confirmed"]]
    assert {(rule["experiment_id"], rule["direction"]) for rule in confirmed_rules} == {
        (1, "harmed")
    }
    top_rule = min(confirmed_rules, key=lambda rule: rule["place"])
    assert (top_rule["place"], top_rule["rule"]) == (
        1,
        "os = Android and earlier_messages >= 1",
    )
    assert top_rule["holdout_effect"] == pytest.approx(-0.15, abs=0.04)


def test_segment_search_recovers_age_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    feed_rows = []
    day = date(2022, 11, 14)
    for user_id in range(6000):
        arm = 1 + user_id % 2
        age = int(rng.integers(15, 70))
        likes = rng.binomial(12, 0.1 if arm == 2 and age >= 55 else 0.3)
        profile = {"exp_group": arm, "age": age, "gender": int(rng.integers(2))}
        feed_rows += [
            feed_row(user_id, action, **profile)
            for action in ["view"] * 12 + ["like"] * likes
        ]
    experiments_df = make_df(
        spark, [(1, "harmful", day, day, 1, 2)], EXPERIMENTS_SCHEMA
    )
    rules_df = harmed_segment_search(
        make_feed_df(spark, feed_rows), make_message_df(spark, []), experiments_df
    )
    ((direction, rule),) = sorted_tuples(
        rules_df.where("confirmed"), "direction", "rule"
    )
    assert direction == "harmed" and rule in ("age >= 54", "age >= 55", "age >= 56")


def test_segment_search_returns_unique_rules(spark, data_dir):
    rules = queries.harmed_segment_search(spark, data_dir).toArrow()
    for key_columns in (
        ("experiment_id", "rule"),
        ("experiment_id", "direction", "place"),
    ):
        assert len(set(sorted_tuples(rules, *key_columns))) == rules.num_rows > 0
