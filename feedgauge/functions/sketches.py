"""HyperLogLog sketches of user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
)

# 2^14 registers: at most 16 KB and a standard error of 0.8%. Small sets take a few bytes per element.
SKETCH_PRECISION = 14


def sketch(ids: Column | str) -> Column:
    """Aggregate the non-null ids into a sketch that ``hll_union_agg`` can merge."""
    return hll_sketch_agg(ids, SKETCH_PRECISION)


def estimate(sketch_col: Column | str) -> Column:
    """Estimate the number of distinct ids in a sketch.

    The estimate of an unmerged sketch depends on insertion order. A union with itself forces a
    register-only estimate, which is independent of row order and partitioning.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def distinct_count(ids: Column | str, approximate: bool = False) -> Column:
    """Count distinct non-null ids. The count is exact unless ``approximate`` is set."""
    return estimate(sketch(ids)) if approximate else count_distinct(ids)
