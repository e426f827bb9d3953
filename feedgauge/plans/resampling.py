"""A/A test, bootstrap and power simulation queries. Sampling is seeded, so results are reproducible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.cluster import new_scratch_path
from feedgauge.jobs.experiments import run_aa_test, run_ab_test
from feedgauge.operators import bootstrap, histograms, power, subsampling
from feedgauge.operators.units import user_experiment_metrics
from feedgauge.plans.inputs import (
    MAIN_PAIR,
    TEST_WEEK,
    AA_TEST_ARMS,
    UNTREATED_WEEK,
    DataFolder,
)

# Number of subsamples returned by ``repeated_subsamples``.
NUM_WEIGHT_REPLICATES = 200


def aa_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate of Welch's t-test on user CTR over repeated subsamples of two untreated arms."""
    feed_path = DataFolder(spark, data_dir).feed_path
    output_path = new_scratch_path(spark, "aa-test")
    return run_aa_test(spark, feed_path, output_path, UNTREATED_WEEK, AA_TEST_ARMS)


def repeated_subsamples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in each equal-sized random subsample of the two untreated arms."""
    return subsampling.repeated_subsamples(
        _load_untreated_population(spark, data_dir), replicates=NUM_WEIGHT_REPLICATES
    ).drop("ctr")


def aa_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on each random subsample of the two untreated arms."""
    return subsampling.aa_pvalues(_load_untreated_population(spark, data_dir))


def aa_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the false positive rate of the A/A tests at the 0.05 significance level."""
    return subsampling.aa_false_positive_rate(aa_pvalues(spark, data_dir))


def pvalue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the A/A p-value histogram, which is roughly uniform if the split is unbiased and the arms are large."""
    return histograms.pvalue_histogram(aa_pvalues(spark, data_dir))


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pooled CTR between the main treatment and control arms using a Poisson bootstrap of the difference."""
    feed_path = DataFolder(spark, data_dir).feed_path
    output_path = new_scratch_path(spark, "ab-test")
    return run_ab_test(spark, feed_path, output_path, TEST_WEEK, MAIN_PAIR)


def poisson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unit in the main arm pair a Poisson weight per replicate, for bootstrapping other statistics."""
    return bootstrap.poisson_weights(_load_main_pair_metrics(spark, data_dir))


def bootstrap_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Poisson bootstrap replicates of pooled CTR for both arms of the main pair."""
    return bootstrap.bootstrap_ctr(_load_main_pair_metrics(spark, data_dir))


def compare_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and 95% confidence interval of the bootstrapped CTR difference between arms."""
    return bootstrap.compare_bootstrap(bootstrap_ctr(spark, data_dir), *MAIN_PAIR)


def bootstrap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each arm's replicates to show whether control and treatment overlap."""
    return histograms.bootstrap_histogram(bootstrap_ctr(spark, data_dir))


def power_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the statistical power of user CTR and linearized likes by simulating a known lift on untreated users."""
    return power.power_simulation(
        user_experiment_metrics(DataFolder(spark, data_dir).feed(), UNTREATED_WEEK)
    )


def _load_untreated_population(
    spark: SparkSession, data_dir: str
) -> subsampling.Population:
    user_metrics = user_experiment_metrics(
        DataFolder(spark, data_dir).feed(), UNTREATED_WEEK, AA_TEST_ARMS
    )
    return subsampling.build_population(user_metrics, AA_TEST_ARMS)


def _load_main_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_experiment_metrics(
        DataFolder(spark, data_dir).feed(), TEST_WEEK, MAIN_PAIR
    )
