"""Histogram tables with one row per ``bin``, including empty bins, holding ``bin_low``, ``bin_high`` and a count.

Bins have equal width and span the minimum to the maximum value. The last bin includes the maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    percentile,
    sequence,
    struct,
    try_element_at,
    when,
)

from feedgauge.cluster import broadcast_if_small, checkpoint
from feedgauge.functions.measures import TOLERANCE, safe_divide, total
from feedgauge.operators.ranking import exact_quantiles
from feedgauge.operators.units import (
    ARM_PAIR,
    LINEARIZED,
    SIDES,
    ArmPair,
    compare_arms,
    explode_compared_arms,
    is_on_side,
    linearize,
    unit_count,
)

MAX_BINS = 1000
PVALUE_BINS = 40
SUMMARY_QUANTILES = {"least": 0.0, "q25": 0.25, "q75": 0.75, "greatest": 1.0}


def metric_histogram(
    units: DataFrame,
    pairs: Sequence[ArmPair],
    metrics: Sequence[str] = ("ctr", LINEARIZED),
    bins: int | None = None,
) -> DataFrame:
    """Build a histogram of ``users`` for each metric and arm, using the same bins for both arms of a pair.

    Each metric is a column of ``units`` or ``linearized_likes``, which requires scanning the units twice.
    """
    comparison_units = compare_arms(units, pairs)
    if LINEARIZED in metrics:
        comparison_units = linearize(comparison_units, ARM_PAIR, len(pairs))
    group_cols = [*ARM_PAIR, "metric"]
    side_counts = (
        total(when(is_on_side(side), col("users"))).alias(side) for side in SIDES
    )
    value_counts = checkpoint(
        comparison_units.withColumn("users", unit_count(comparison_units))
        .unpivot([*ARM_PAIR, "exp_group", "users"], list(metrics), "metric", "value")
        .where(col("value").isNotNull())
        .groupBy(*group_cols, col("value").cast("double").alias("value"))
        .agg(total("users").alias("frequency"), *side_counts)
    )
    bin_specs = _with_bin_count(
        exact_quantiles(value_counts, group_cols, SUMMARY_QUANTILES), bins
    )
    counts_with_specs = value_counts.join(
        broadcast_if_small(bin_specs, len(pairs) * len(metrics)), group_cols
    )
    users = when(is_on_side("control"), col("control")).otherwise(col("treatment"))
    return (
        _count_into_bins(counts_with_specs, group_cols, SIDES, margin=TOLERANCE)
        .withColumn("exp_group", explode_compared_arms())
        .select(
            *group_cols, "exp_group", "bin", "bin_low", "bin_high", users.alias("users")
        )
    )


def pvalue_histogram(tests: DataFrame, bins: int = PVALUE_BINS) -> DataFrame:
    """Build a histogram of ``replicates`` by non-null p-value. It is roughly uniform if the split is unbiased."""
    values = tests.unpivot([], "p_value", "statistic", "value")
    return _replicate_histogram(values, "statistic", bins).drop("statistic")


def bootstrap_histogram(replicates: DataFrame, bins: int | None = None) -> DataFrame:
    """Build a histogram of ``replicates`` by CTR, with separate bins for each arm."""
    return _replicate_histogram(
        replicates.select("exp_group", col("ctr").alias("value")), "exp_group", bins
    )


def _replicate_histogram(
    values: DataFrame, group_col: str, bins: int | None
) -> DataFrame:
    """Bin each group's replicates. Their count is bounded by a parameter, so a window over all of them is safe."""
    group_window = Window.partitionBy(group_col)
    quantiles = {
        name: percentile("value", fraction).over(group_window)
        for name, fraction in SUMMARY_QUANTILES.items()
    }
    non_null_values = values.where(col("value").isNotNull())
    values_with_stats = non_null_values.withColumns(
        quantiles | {"n": count("*").over(group_window), "replicates": lit(1)}
    )
    return _count_into_bins(
        _with_bin_count(values_with_stats, bins), [group_col], ["replicates"]
    )


def _with_bin_count(stats: DataFrame, bins: int | None) -> DataFrame:
    """Add the number of ``bins``, defaulting to the larger of the Sturges and Freedman-Diaconis estimates."""
    value_range = col("greatest") - col("least")
    sturges = log2("n") + 1
    freedman_diaconis = safe_divide(
        value_range * cbrt("n"), 2 * (col("q75") - col("q25"))
    )
    auto_bins = ceil(
        F.round(least(greatest(sturges, freedman_diaconis), lit(MAX_BINS)), 11)
    )
    return stats.withColumn(
        "bins",
        when(value_range > 0, auto_bins if bins is None else bins)
        .otherwise(1)
        .cast("int"),
    )


def _count_into_bins(
    values: DataFrame,
    group_cols: Sequence[str],
    count_cols: Sequence[str],
    margin: float = 0.0,
) -> DataFrame:
    """Sum ``count_cols`` per bin. Each row must have its histogram's ``least``, ``greatest`` and ``bins``."""
    histogram_keys = [*group_cols, "least", "greatest", "bins"]
    bin_index = col("bin")
    bin_sums = try_element_at("filled", bin_index)
    return (
        values.groupBy(*histogram_keys, _bin_index(col("value") + margin).alias("bin"))
        .agg(struct(*(total(name).alias(name) for name in count_cols)).alias("sums"))
        .groupBy(*histogram_keys)
        .agg(map_from_entries(collect_list(struct("bin", "sums"))).alias("filled"))
        .withColumn("bin", explode(sequence(lit(1), "bins")))
        .select(
            *group_cols,
            bin_index,
            _bin_edge(bin_index - 1).alias("bin_low"),
            _bin_edge(bin_index).alias("bin_high"),
            *(coalesce(bin_sums[name], lit(0)).alias(name) for name in count_cols),
        )
    )


def _bin_edge(edge_index: Column) -> Column:
    min_value = col("least")
    max_value = col("greatest")
    bins = col("bins")
    return when(edge_index == bins, max_value).otherwise(
        min_value + (max_value - min_value) * edge_index / bins
    )


def _bin_index(value: Column) -> Column:
    """Return a value's bin index. Division can be off by one near an edge, so check against the reported edges."""
    min_value, bins = col("least"), col("bins")
    estimate = floor(
        least(
            safe_divide((value - min_value) * bins, col("greatest") - min_value), bins
        )
    )
    offset = (value >= _bin_edge(estimate)).cast("int") + (
        value >= _bin_edge(estimate + 1)
    ).cast("int")
    return least(estimate + offset, bins).cast("int")
