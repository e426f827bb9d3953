"""Experiment rollout decisions based on split validity, the treatment effect on likes and a messaging guardrail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from feedgauge.cluster import Spill
from feedgauge.functions.clock import DAYS_PER_WEEK, timestamp_lit
from feedgauge.operators.experiments import scorecard, with_messages_sent
from feedgauge.operators.splits import with_split_test
from feedgauge.operators.units import LINEARIZED, SIDES, experiment_units, is_on_side
from feedgauge.operators.welch import SIGNIFICANCE

UNFINISHED = "unfinished"
STATISTIC_COLUMNS = (
    "p_split",
    "p_before",
    "effect",
    "p_effect",
    "guardrail",
    "p_guardrail",
)
CONCLUSION_TEMPLATE = (
    "Experiment %d: %s\nSplit: p = %s for the arm sizes, p = %s for the CTR of the week before\n"
    "Linearized likes: %s, p = %s\nMessages sent: %s, p = %s"
)


def _units_during_and_before(
    feed: DataFrame, experiments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the units for each experiment period and its one-week pre-period, in a single scan of the feed."""

    def tag_period(is_before: bool) -> DataFrame:
        return experiments.withColumn(
            "experiment_id", struct("experiment_id", lit(is_before).alias("is_before"))
        )

    pre_period = {
        "first_date": date_sub("first_date", DAYS_PER_WEEK),
        "last_date": date_sub("first_date", 1),
    }
    units = experiment_units(
        feed, tag_period(False).union(tag_period(True).withColumns(pre_period))
    )
    materialized = Spill(units.select("experiment_id.*", *units.columns[1:])).rows
    return materialized.where(~col("is_before")), materialized.where("is_before")


def _decision(run_date: date, alpha: float) -> Column:
    def is_significant(statistic: str) -> Column:
        return col(f"p_{statistic}") <= alpha

    def is_significant_drop(statistic: str) -> Column:
        return is_significant(statistic) & (col(statistic) < 0)

    return (
        when(col("last_date") >= run_date, UNFINISHED)
        .when(col("p_effect").isNull(), "no_data")
        .when(is_significant("split") | is_significant("before"), "suspect_split")
        .when(
            is_significant_drop("effect") | is_significant_drop("guardrail"), "reject"
        )
        .when(is_significant("effect") & (col("effect") > 0), "roll_out")
        .otherwise("inconclusive")
    )


def _conclusion() -> Column:
    formatted_stats = (
        when(isnull(name), "n/a").otherwise(format_string("%.4f", F.round(name, 4)))
        for name in STATISTIC_COLUMNS
    )
    message = format_string(
        CONCLUSION_TEMPLATE, "experiment_id", "decision", *formatted_stats
    )
    return when(col("decision") != UNFINISHED, message)


def rollout_decisions(
    feed: DataFrame,
    messages: DataFrame,
    experiments: DataFrame,
    run_date: date,
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Return each experiment's ``decision``, test statistics and ``message``, using events before the run date.

    The split is suspect if the arms differ significantly in size (``p_split``) or in the previous week's user CTR
    (``p_before``). Otherwise, a significant drop in linearized likes (``effect``) or messages sent (``guardrail``)
    rejects the treatment, and a significant lift in likes rolls it out. Unfinished experiments have a null message.
    """
    feed, messages = (
        log.where(col("time") < timestamp_lit(run_date)) for log in (feed, messages)
    )
    units, pre_period_units = _units_during_and_before(feed, experiments)

    def compare_arms(df: DataFrame, metric: str, alias: str) -> DataFrame:
        results = scorecard(df, experiments.select("experiment_id"), [metric])
        return results.select(
            "experiment_id",
            col("difference").alias(alias),
            col("p_value").alias(f"p_{alias}"),
        )

    arm_sizes = units.groupBy("experiment_id").agg(
        *(count_if(is_on_side(side)).alias(f"users_{side}") for side in SIDES)
    )
    return (
        experiments.join(
            with_split_test(arm_sizes).withColumnRenamed("p_value", "p_split"),
            "experiment_id",
            "left",
        )
        .join(compare_arms(pre_period_units, "ctr", "before"), "experiment_id")
        .join(compare_arms(units, LINEARIZED, "effect"), "experiment_id")
        .join(
            compare_arms(
                with_messages_sent(units, messages, experiments),
                "messages_sent",
                "guardrail",
            ),
            "experiment_id",
        )
        .select(
            "experiment_id",
            *STATISTIC_COLUMNS,
            _decision(run_date, alpha).alias("decision"),
        )
        .withColumn("message", _conclusion())
    )
