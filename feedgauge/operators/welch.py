"""Welch's two-sided t-test for a difference in means, and Holm's correction for multiple comparisons.

Differences and ``t`` are treatment minus control. Test statistics are null if either side has fewer than two
values or both sides have zero variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    rank,
    sqrt,
    struct,
    when,
)

from feedgauge.functions.distributions import student_t_p_value
from feedgauge.functions.measures import safe_divide
from feedgauge.functions.moments import summarize
from feedgauge.operators.units import SIDES, is_on_side

SIGNIFICANCE = 0.05
STATISTICS = ("t", "dof", "p_value")
TEST_COLUMNS = ("users_control", "users_treatment", "difference", *STATISTICS)


def side_summaries(metric: str) -> list[Column]:
    """Build aggregates over comparison units for a metric's ``control`` and ``treatment`` summary statistics."""
    return [
        summarize(when(is_on_side(side), col(metric))).alias(side) for side in SIDES
    ]


def with_welch(summaries: DataFrame) -> DataFrame:
    """Add the ``TEST_COLUMNS``, computed from the nullable ``control`` and ``treatment`` summary structs."""
    control, treatment = map(col, SIDES)
    mean_variances = [
        safe_divide(side["variance"], side["n"]) for side in (control, treatment)
    ]
    difference_variance = mean_variances[0] + mean_variances[1]
    dof_terms = [
        safe_divide(var * var, side["n"] - 1)
        for var, side in zip(mean_variances, (control, treatment))
    ]
    difference = treatment["mean"] - control["mean"]
    test_stats = summaries.withColumns(
        {
            "users_control": coalesce(control["n"], lit(0)),
            "users_treatment": coalesce(treatment["n"], lit(0)),
            "difference": difference,
            "t": safe_divide(difference, sqrt(difference_variance)),
            "dof": safe_divide(
                difference_variance * difference_variance, dof_terms[0] + dof_terms[1]
            ),
        }
    )
    return test_stats.withColumn("p_value", student_t_p_value(col("t"), col("dof")))


def welch_ttest(
    comparison_units: DataFrame, metric: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on a metric within each ``by`` group, ignoring null values."""
    return with_welch(
        comparison_units.groupBy(*by).agg(*side_summaries(metric))
    ).select(*by, *TEST_COLUMNS)


def with_holm(test_results: DataFrame, family: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted``, Holm's step-down adjustment over the non-null p-values of each family."""
    family_window = Window.partitionBy(*family)
    ordered_window = family_window.orderBy(asc_nulls_last("p_value"))
    remaining_tests = (
        count("p_value").over(family_window) - rank().over(ordered_window) + 1
    )
    adjusted = when(
        col("p_value").isNotNull(),
        least(F.max("p_adjusted").over(ordered_window), lit(1.0)),
    )
    return test_results.withColumn(
        "p_adjusted", col("p_value") * remaining_tests
    ).withColumn("p_adjusted", adjusted)


def welch_arm_pairs(units: DataFrame, metrics: Sequence[str] = ("ctr",)) -> DataFrame:
    """Run pairwise Welch's t-tests between all arms, with Holm's correction per metric.

    The lower-numbered arm is the control. Units are aggregated once per arm; only those summaries are paired.
    """
    metric_values = units.unpivot("exp_group", list(metrics), "metric", "value").where(
        col("value").isNotNull()
    )
    arm_stats = metric_values.groupBy("metric", "exp_group").agg(
        summarize(col("value")).alias("treatment")
    )
    preceding_window = (
        Window.partitionBy("metric")
        .orderBy("exp_group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    control_struct = struct(
        col("exp_group").alias("control_arm"), col("treatment").alias("control")
    )
    pairs = arm_stats.withColumn(
        "controls", collect_list(control_struct).over(preceding_window)
    ).select("*", inline("controls"))
    return with_holm(with_welch(pairs), family=["metric"]).select(
        "metric",
        "control_arm",
        col("exp_group").alias("treatment_arm"),
        *(f"users_{side}" for side in SIDES),
        *(col(side)["mean"].alias(f"mean_{side}") for side in SIDES),
        *STATISTICS,
        "p_adjusted",
    )
