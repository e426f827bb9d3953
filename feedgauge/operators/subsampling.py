"""A/A testing: Welch's t-test on repeated random subsamples of two arms that received the same treatment.

Assigning every unit a random number per replicate would cost O(units * replicates). Instead, each arm's units are
indexed once, and each replicate draws only the indices needed for its sample.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from feedgauge.cluster import broadcast_if_small, checkpoint
from feedgauge.functions.distributions import seeded_hash
from feedgauge.functions.measures import safe_divide
from feedgauge.functions.moments import summarize
from feedgauge.operators.filters import filter_arms
from feedgauge.operators.ranking import with_preceding_weight
from feedgauge.operators.units import SIDES
from feedgauge.operators.welch import SIGNIFICANCE, STATISTICS, with_welch

# A/A test defaults: users sampled per arm, number of subsamples and random seed.
SAMPLE_SIZE = 500
REPLICATES = 10_000
SEED = 1

# Target workload per task for indexing and for sampling.
UNITS_PER_BLOCK = 100_000
DRAWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Population:
    """Units from two arms that have at least one view, each with a zero-based ``position`` within its arm."""

    units: DataFrame
    sizes: dict[int, int]

    def sample_size(self, requested: int | None = None) -> int:
        """Return the requested sample size, defaulting to 500 capped at half the smaller arm (minimum 2).

        Raises ``ValueError`` if the size is below 2 or exceeds the size of either arm.
        """
        smallest_arm = min(self.sizes, key=self.sizes.get)
        size = (
            max(2, min(SAMPLE_SIZE, self.sizes[smallest_arm] // 2))
            if requested is None
            else requested
        )
        if size < 2:
            raise ValueError(f"a sample needs at least 2 units, not {size}")
        if size > self.sizes[smallest_arm]:
            raise ValueError(
                f"arm {smallest_arm} has {self.sizes[smallest_arm]} units, too few for a sample of {size}"
            )
        return size


def build_population(units: DataFrame, arms: tuple[int, int]) -> Population:
    """Index the units with a defined CTR within each arm. The indices depend only on the user IDs."""
    if arms[0] == arms[1]:
        raise ValueError(f"two different arms are needed, not {arms}")
    eligible = checkpoint(
        filter_arms(units, arms)
        .where(col("views") > 0)
        .select("exp_group", "user_id", "ctr")
    )
    arm_sizes = dict(
        zip(
            arms,
            eligible.select(
                *(count_if(col("exp_group") == arm) for arm in arms)
            ).first(),
        )
    )
    block = pmod(
        xxhash64("user_id"), lit(max(arm_sizes.values()) // UNITS_PER_BLOCK + 1)
    )
    indexed = with_preceding_weight(
        eligible, ["exp_group"], block, "user_id", weight=lit(1)
    )
    return Population(
        indexed.select(*eligible.columns, col("preceding").alias("position")), arm_sizes
    )


def _sample_positions(arm_size: int, size: int) -> Column:
    """Return an array of ``size`` positions sampled uniformly without replacement, seeded by the row's ``stream``."""

    def hash_index(index: Column) -> Column:
        return xxhash64("stream", index)

    if 2 * size > arm_size:
        keyed_positions = transform(
            sequence(lit(0), lit(arm_size - 1)), lambda i: array(hash_index(i), i)
        )
        return transform(
            F.slice(sort_array(keyed_positions), 1, size), lambda pair: pair[1]
        )
    # The first distinct values of independent draws form a sample without replacement. Fewer than
    # size^2 / arm_size duplicates are expected, so oversample by twice that number plus 64.
    num_draws = size + 2 * size * size // arm_size + 64
    draws = transform(
        sequence(lit(1), lit(num_draws)), lambda i: pmod(hash_index(i), lit(arm_size))
    )
    return F.slice(array_distinct(draws), 1, size)


def repeated_subsamples(
    source: Population,
    size: int | None = None,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Sample units uniformly without replacement for each arm and ``replicate`` (numbered from 1)."""
    size = source.sample_size(size)
    spark = source.units.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 2 * size * replicates // DRAWS_PER_TASK
    )
    positions = coalesce(
        *(
            when(col("exp_group") == arm, _sample_positions(arm_size, size))
            for arm, arm_size in source.sizes.items()
        )
    )
    validated = when(F.size("drawn") == size, col("drawn")).otherwise(
        raise_error("a sample fell short")
    )
    draws = (
        spark.range(1, replicates + 1, numPartitions=num_partitions)
        .select(
            col("id").cast("int").alias("replicate"),
            explode(lit(list(source.sizes))).alias("exp_group"),
        )
        .withColumn("stream", seeded_hash(seed, "replicate", "exp_group"))
        .withColumn("drawn", positions)
        .select("replicate", "exp_group", explode(validated).alias("position"))
    )
    unit_lookup = broadcast_if_small(source.units, sum(source.sizes.values()))
    return draws.join(unit_lookup, ["exp_group", "position"]).select(
        "replicate", "exp_group", "user_id", "ctr"
    )


def aa_pvalues(
    source: Population,
    size: int | None = None,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch's t-test on user CTR for each replicate. The difference is the second arm minus the first."""
    samples = repeated_subsamples(source, size, replicates, seed)
    summaries = samples.groupBy("replicate", "exp_group").agg(
        summarize(col("ctr")).alias("summary")
    )
    arm_summaries = (
        F.max(when(col("exp_group") == arm, col("summary"))).alias(side)
        for side, arm in zip(SIDES, source.sizes)
    )
    return with_welch(summaries.groupBy("replicate").agg(*arm_summaries)).select(
        "replicate", *STATISTICS
    )


def aa_false_positive_rate(
    test_results: DataFrame, level: float = SIGNIFICANCE
) -> DataFrame:
    """Return the fraction of all ``replicates`` significant at ``level``. Undefined tests count as not significant."""
    rate = safe_divide(count_if(col("p_value") <= level), count("*"))
    return test_results.select(
        count("*").cast("int").alias("replicates"), rate.alias("false_positive_rate")
    )
