"""Poisson bootstrap for pooled CTR (Hanley and MacGibbon, 2006)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    sequence,
    shiftrightunsigned,
    when,
)

from feedgauge.cluster import spread
from feedgauge.functions.distributions import (
    seeded_hash,
    seeded_uniform,
    poisson_from_uniform,
)
from feedgauge.functions.measures import safe_divide, totals
from feedgauge.operators.units import UNIT_KEY, unit_cells

# Default number of bootstrap replicates and random seed for the weights.
REPLICATES = 2000
SEED = 1234

WEIGHTED_SUMS_SCHEMA = (
    "replicate int, exp_group int, weighted_likes bigint, weighted_views bigint"
)


def poisson_weights(
    units: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Return one row per unit and ``replicate``, with an independent Poisson(1) ``weight``.

    This supports any statistic but produces units * replicates rows. ``bootstrap_ctr`` is much cheaper.
    """
    exploded = spread(units, *UNIT_KEY).withColumn(
        "replicate", explode(sequence(lit(1), lit(replicates)))
    )
    uniform_draws = exploded.withColumn(
        "weight", seeded_uniform(seed, *UNIT_KEY, "replicate")
    )
    return uniform_draws.withColumn("weight", poisson_from_uniform(col("weight")))


def bootstrap_ctr(
    units: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute ``weighted_likes``, ``weighted_views`` and their ratio ``ctr`` per arm and ``replicate``.

    The sum of m Poisson(1) weights is Poisson(m), so units with the same likes and views can share one draw.
    The cost therefore scales with the number of distinct (likes, views) pairs rather than the number of
    users. Each pair seeds its own generator, which makes the result independent of partitioning.
    """
    seeded_cells = (
        unit_cells(units)
        .drop("ctr")
        .withColumn(
            "stream",
            shiftrightunsigned(seeded_hash(seed, "exp_group", "likes", "views"), 1),
        )
        .repartition(units.sparkSession.sparkContext.defaultParallelism, "stream")
    )

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_arm: dict[int, np.ndarray] = {}
        for batch in batches:
            for arm, likes, views, users, cell_seed in zip(*batch.to_pydict().values()):
                weights = np.random.default_rng(cell_seed).poisson(users, replicates)
                sums_by_arm[arm] = sums_by_arm.get(arm, 0) + np.outer(
                    (likes, views), weights
                )
        for arm, (likes, views) in sums_by_arm.items():
            yield pa.record_batch(
                {
                    "replicate": np.arange(1, replicates + 1, dtype=np.int32),
                    "exp_group": np.full(replicates, arm, dtype=np.int32),
                    "weighted_likes": likes,
                    "weighted_views": views,
                }
            )

    return (
        seeded_cells.mapInArrow(compute_weighted_sums, WEIGHTED_SUMS_SCHEMA)
        .groupBy("replicate", "exp_group")
        .agg(*totals(("weighted_likes", "weighted_views")))
        .withColumn("ctr", safe_divide("weighted_likes", "weighted_views"))
    )


def compare_bootstrap(replicates: DataFrame, control: int, treatment: int) -> DataFrame:
    """Summarize treatment minus control CTR: mean, 95% percentile interval and share of replicates above zero."""
    control_ctr, treatment_ctr = (
        F.max(when(col("exp_group") == arm, col("ctr"))) for arm in (control, treatment)
    )
    differences = replicates.groupBy("replicate").agg(
        (treatment_ctr - control_ctr).alias("difference")
    )
    return differences.select(
        avg("difference").alias("mean_difference"),
        percentile("difference", 0.025).alias("ci_low"),
        percentile("difference", 0.975).alias("ci_high"),
        safe_divide(count_if(col("difference") > 0), count("difference")).alias(
            "share_above_zero"
        ),
    )
