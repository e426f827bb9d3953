"""Intermediate steps for comparing the tested arm pairs on user metrics from the test week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import experiments, units, welch
from feedgauge.plans.experiments import user_experiment_metrics
from feedgauge.plans.inputs import TESTED_PAIRS


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on user CTR for each tested arm pair."""
    pair_metrics = units.compare_arms(
        user_experiment_metrics(spark, data_dir), TESTED_PAIRS
    )
    return welch.welch_ttest(pair_metrics, "ctr", by=units.ARM_PAIR)


def linearize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add linearized likes to the user metrics of each tested arm pair."""
    pair_metrics = units.compare_arms(
        user_experiment_metrics(spark, data_dir), TESTED_PAIRS
    )
    return units.linearize(
        pair_metrics, by=units.ARM_PAIR, comparisons=len(TESTED_PAIRS)
    )


def compare_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user CTR and linearized likes tests for each tested arm pair, without histograms."""
    return experiments.compare_sensitivity(
        user_experiment_metrics(spark, data_dir), TESTED_PAIRS
    )
