"""Statistical tests and traffic split checks for A/B experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import checkpoint, new_scratch_path
from feedgauge.jobs.experiments import decide_rollouts, run_linearized_test
from feedgauge.operators import experiments, histograms, splits, units, welch
from feedgauge.operators.filters import filter_date_range
from feedgauge.plans.inputs import (
    MAIN_PAIR,
    RUN_DATE,
    TEST_WEEK,
    TESTED_ARMS,
    TESTED_PAIRS,
    UNTREATED_WEEK,
    DataFolder,
)


def user_experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, views and CTR per tested arm and user in the test week."""
    return units.user_experiment_metrics(
        DataFolder(spark, data_dir).feed(), TEST_WEEK, TESTED_ARMS
    )


def pooled_ctr_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's pooled CTR in the test week, with standard errors clustered by user."""
    return units.pooled_ctr(
        units.user_experiment_metrics(DataFolder(spark, data_dir).feed(), TEST_WEEK)
    )


def welch_arm_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on user CTR for every pair of arms, corrected for multiple comparisons."""
    user_metrics = units.user_experiment_metrics(
        DataFolder(spark, data_dir).feed(), TEST_WEEK
    )
    return welch.welch_arm_pairs(user_metrics).drop("metric")


def linearized_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test both arm pairs on user CTR and linearized likes to compare metric sensitivity."""
    feed_path = DataFolder(spark, data_dir).feed_path
    output_path = new_scratch_path(spark, "linearized")
    return run_linearized_test(spark, feed_path, output_path, TEST_WEEK, TESTED_PAIRS)


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of user CTR and linearized likes by arm, with shared bins within each pair."""
    user_metrics = checkpoint(user_experiment_metrics(spark, data_dir))
    return histograms.metric_histogram(user_metrics, TESTED_PAIRS).drop("treatment_arm")


def segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the main treatment's effect within each OS, gender and age segment."""
    return experiments.segment_effects(
        filter_date_range(DataFolder(spark, data_dir).feed(), TEST_WEEK), *MAIN_PAIR
    )


def sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sample size per arm needed to detect a given lift, using the pre-period week."""
    pre_period_metrics = units.user_experiment_metrics(
        DataFolder(spark, data_dir).feed(), UNTREATED_WEEK
    )
    return experiments.sample_size_plan(pre_period_metrics)


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's linearized likes in every registered experiment."""
    feed, registry = _read_feed_and_registry(spark, data_dir)
    linearized = units.linearize(
        units.experiment_units(feed, registry), ["experiment_id"], registry.count()
    )
    return linearized.drop(*units.ARM_PAIR, "ctr")


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every registered experiment on views, likes, CTR and linearized likes."""
    return experiments.experiment_scorecard(*_read_feed_and_registry(spark, data_dir))


def messaging_guardrail_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the feed experiments affect their users' messaging activity."""
    data = DataFolder(spark, data_dir)
    return experiments.messaging_guardrail_test(*data.logs(), data.experiments())


def cumulative_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's cumulative effect on linearized likes and its p-value by day."""
    return experiments.cumulative_test(*_read_feed_and_registry(spark, data_dir))


def pre_period_adjusted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment on likes, using the preceding week's likes for variance reduction (CUPED)."""
    return experiments.pre_period_adjusted_test(
        *_read_feed_and_registry(spark, data_dir)
    )


def trimmed_linearized_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment on linearized likes, excluding users above the 99th percentile of views."""
    return experiments.trimmed_linearized_test(
        *_read_feed_and_registry(spark, data_dir)
    )


def ctr_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on each experiment's user CTR to handle non-normal distributions."""
    return experiments.ctr_rank_test(*_read_feed_and_registry(spark, data_dir))


def split_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch against an even split and count users in both arms."""
    return splits.split_balance_check(*_read_feed_and_registry(spark, data_dir))


def rollout_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollout decision for each registered experiment, with the supporting checks and tests."""
    data = DataFolder(spark, data_dir)
    outbox_path = new_scratch_path(spark, "outbox")
    return decide_rollouts(
        spark, *data.log_paths, data.path("experiments"), outbox_path, RUN_DATE
    )


def arm_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of users who switch between arms."""
    return splits.arm_crossovers(DataFolder(spark, data_dir).feed())


def _read_feed_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.feed(), data.experiments()
