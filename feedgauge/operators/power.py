"""Estimate each metric's statistical power by simulating experiments with a known lift.

Units with equal counts form one weighted cell, and cells are hash-partitioned into blocks of bounded size. Each task
derives from the seed how many of a replicate's draws fall in its block, samples them, and returns only their sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedgauge.cluster import Spill
from feedgauge.functions.labels import explode_cases
from feedgauge.functions.measures import total
from feedgauge.functions.moments import (
    SUM_FIELDS,
    ratio_slope,
    residual_summary,
    summary_from_sums,
)
from feedgauge.operators.units import LINEARIZED, SIDES
from feedgauge.operators.welch import SIGNIFICANCE, with_welch

REPLICATES = 10_000
SEED = 1
CELLS_PER_BLOCK = 500_000

# Approximate number of draws a task holds in memory at once, unless a single replicate needs more.
DRAWS_PER_TASK = 1_000_000

SCENARIO_KEY = ("users_per_arm", "lift_percent")
SUM_COLUMNS = (*SUM_FIELDS, "ctrs", "squares")


def _simulated_sums(
    units: DataFrame,
    sizes: Sequence[int],
    lifts: Sequence[int],
    replicates: int,
    seed: int,
    cells_per_block: int,
) -> DataFrame:
    """Compute ``SUM_COLUMNS`` over each block's draws, per scenario, ``replicate`` and ``side``."""
    cell_counts = Spill(units.where(col("views") > 0).groupBy("likes", "views").count())
    num_blocks = cell_counts.count // cells_per_block + 1
    cells = cell_counts.rows.withColumn(
        "block", pmod(xxhash64("likes", "views"), lit(num_blocks))
    )
    units_per_block = dict(cells.groupBy("block").sum("count").collect())
    weights = np.array([units_per_block.get(block, 0) for block in range(num_blocks)])
    batch_size = max(1, DRAWS_PER_TASK // max(sizes))

    def simulate(key: tuple, block_cells: pa.Table) -> pa.Table:
        block, batch_start = (part.as_py() for part in key)
        block_cells = block_cells.sort_by(
            [("likes", "ascending"), ("views", "ascending")]
        )
        replicate_ids = np.arange(
            batch_start, min(batch_start + batch_size, replicates)
        )
        cumulative_counts = np.cumsum(block_cells["count"].to_numpy())
        tables = []
        for size in sizes:
            for is_treated, side in enumerate(SIDES):
                shared_rng, block_rng = (
                    np.random.default_rng([seed, batch_start, size, is_treated, stream])
                    for stream in (0, block + 1)
                )
                draw_counts = shared_rng.multinomial(
                    size, weights / weights.sum(), len(replicate_ids)
                )[:, block]
                cell_idx = np.searchsorted(
                    cumulative_counts,
                    block_rng.integers(cumulative_counts[-1], size=draw_counts.sum()),
                    "right",
                )
                replicate_idx = np.repeat(np.arange(len(replicate_ids)), draw_counts)
                likes = block_cells["likes"].to_numpy()[cell_idx]
                x = block_cells["views"].to_numpy()[cell_idx].astype(float)
                for lift in lifts:
                    y = (
                        likes + block_rng.binomial(likes, lift / 100) * 1.0
                        if is_treated
                        else likes * 1.0
                    )
                    terms = (
                        np.ones_like(x),
                        x,
                        y,
                        x * x,
                        x * y,
                        y * y,
                        y / x,
                        (y / x) ** 2,
                    )
                    sums = {
                        name: np.bincount(replicate_idx, term, len(replicate_ids)) * 1.0
                        for name, term in zip(SUM_COLUMNS, terms)
                    }
                    key_cols = zip(
                        (*SCENARIO_KEY, "side", "replicate"),
                        np.broadcast_arrays(size, lift, side, replicate_ids),
                    )
                    tables.append(
                        pa.table(
                            {name: values.tolist() for name, values in key_cols} | sums
                        )
                    )
        return pa.concat_tables(tables)

    schema = "users_per_arm long, lift_percent long, side string, replicate long"
    batch_starts = explode(sequence(lit(0), lit(replicates - 1), lit(batch_size)))
    batches = cells.withColumn("first", batch_starts).repartition(
        num_blocks * (replicates // batch_size + 1), "block", "first"
    )
    return batches.groupBy("block", "first").applyInArrow(
        simulate, schema + "".join(f", {name} double" for name in SUM_COLUMNS)
    )


def power_simulation(
    units: DataFrame,
    sizes: Sequence[int] = (100, 500, 2000),
    lifts_percent: Sequence[int] = (2, 5, 10),
    replicates: int = REPLICATES,
    seed: int = SEED,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Estimate the ``power`` of Welch's t-test on user CTR and linearized likes for each arm size and lift.

    Each replicate samples both arms with replacement from the units with views, then counts each treatment like
    twice with probability equal to the lift. An undefined test does not reject the null hypothesis.
    """

    def aggregate_side(side: str) -> Column:
        return struct(
            *(
                total(when(col("side") == side, col(name))).alias(name)
                for name in SUM_COLUMNS
            )
        )

    block_sums = _simulated_sums(
        units, sizes, lifts_percent, replicates, seed, cells_per_block
    )
    arms = block_sums.groupBy(*SCENARIO_KEY, "replicate").agg(
        *(aggregate_side(side).alias(f"{side}_sums") for side in SIDES)
    )
    sums_by_side = {side: col(f"{side}_sums") for side in SIDES}
    metrics = {
        "ctr": {
            side: summary_from_sums(sums["n"], sums["ctrs"], sums["squares"])
            for side, sums in sums_by_side.items()
        },
        LINEARIZED: {
            side: residual_summary(sums, ratio_slope(sums_by_side["control"]))
            for side, sums in sums_by_side.items()
        },
    }
    tests = with_welch(
        arms.select(
            *(col(name).cast("int") for name in SCENARIO_KEY),
            explode_cases("metric", metrics),
        )
    )
    power = count_if(col("p_value") <= SIGNIFICANCE) / count("*")
    return tests.groupBy(*SCENARIO_KEY, "metric").agg(
        count("*").cast("int").alias("replicates"), power.alias("power")
    )
