"""Iterative queries: message graph algorithms and model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.models import (
    churn,
    forecast,
    mixture,
    outliers,
    segments,
    shrinkage,
    uplift,
)
from feedgauge.operators import graph
from feedgauge.operators.filters import filter_date_range
from feedgauge.operators.units import user_experiment_metrics
from feedgauge.plans.inputs import POST_PERIOD_WEEK, MAIN_PAIR, TEST_WEEK, DataFolder


def message_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the two-way message graph, for cluster-randomized messenger experiments."""
    return graph.message_circles(DataFolder(spark, data_dir).messages())


def treatment_spillover_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each control user's hop distance to treated users in the message graph, to assess spillover."""
    test_week_logs = (
        filter_date_range(log, TEST_WEEK) for log in DataFolder(spark, data_dir).logs()
    )
    return graph.treatment_spillover_hops(*test_week_logs, *MAIN_PAIR)


def outlier_user_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity and the three-sigma clipping iteration that removed them as a bot, if any."""
    return outliers.outlier_user_trim(*DataFolder(spark, data_dir).logs())


def ctr_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component mixture model of like rates for each arm of the main pair."""
    user_metrics = user_experiment_metrics(
        DataFolder(spark, data_dir).feed(), TEST_WEEK, MAIN_PAIR
    )
    return mixture.ctr_mixture(user_metrics, MAIN_PAIR)


def ctr_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each user's CTR towards an empirical Bayes prior fitted on all users."""
    return shrinkage.ctr_shrinkage(DataFolder(spark, data_dir).feed())


def like_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model how the main treatment's effect on like probability varies by OS, gender and age."""
    return uplift.like_uplift_model(
        filter_date_range(DataFolder(spark, data_dir).feed(), TEST_WEEK), *MAIN_PAIR
    )


def bucket_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of views, likes and messages per time bucket from prior weeks, alongside the actuals."""
    return forecast.bucket_forecast(
        *DataFolder(spark, data_dir).logs(), POST_PERIOD_WEEK
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test-week user's risk of being inactive on both services the following week."""
    return churn.churn_risk(*DataFolder(spark, data_dir).logs(), TEST_WEEK)


def harmed_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short rules defining segments each registered treatment harms or helps, validated on held-out users."""
    data = DataFolder(spark, data_dir)
    return segments.harmed_segment_search(*data.logs(), data.experiments())
