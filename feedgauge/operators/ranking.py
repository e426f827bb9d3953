"""Exact order statistics for groups that are too large for one task.

An ordered window over a whole group moves that group to a single task, as does Spark's exact ``percentile``.
This module splits each group into ordered blocks, processes them independently and combines only the block totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, ceil, col, floor, when

from feedgauge.functions.measures import total

# Blocks per unit of asinh(value): about 900 between 0 and 1, and 1,000 per factor of e for larger values.
BLOCKS_PER_UNIT = 1000


def value_block(value: Column | str) -> Column:
    """Map a value to a monotonically non-decreasing block number, without scanning the data."""
    return floor(asinh(value) * BLOCKS_PER_UNIT)


def with_preceding_weight(
    df: DataFrame, by: Sequence[str], block: Column, order_col: str, weight: Column
) -> DataFrame:
    """Add the cumulative weight of the group's ``preceding`` rows, and the group's total weight as ``overall``.

    Rows are ordered by ``block`` and then by ``order_col``, which must be unique within a group.
    """
    block_keys = [*by, "block"]
    with_blocks = df.withColumns({"block": block, "weight": weight})
    group_window = Window.partitionBy(*by)
    block_weight = col("block_weight")
    block_offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(total("weight").alias("block_weight"))
        .select(
            *block_keys,
            (
                F.sum(block_weight).over(group_window.orderBy("block")) - block_weight
            ).alias("offset"),
            F.sum(block_weight).over(group_window).alias("overall"),
        )
    )
    offset_in_block = F.sum("weight").over(
        Window.partitionBy(*block_keys).orderBy(order_col)
    ) - col("weight")
    return (
        with_blocks.withColumn("in_block", offset_in_block)
        .join(block_offsets, block_keys)
        .select(
            *df.columns, (col("offset") + col("in_block")).alias("preceding"), "overall"
        )
    )


def exact_quantiles(
    value_counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size ``n`` and linearly interpolated quantiles from the ``frequency`` of each ``value``."""
    ranked = with_preceding_weight(
        value_counts, by, value_block("value"), "value", col("frequency")
    )

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("preceding") <= position, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("overall") - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    quantiles = (
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(*by).agg(F.max("overall").alias("n"), *quantiles)
