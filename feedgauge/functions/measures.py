"""Count and ratio expressions. Undefined ratios are null, because Spark sorts NaN above every number."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, rint, try_divide

VIEW = "view"
LIKE = "like"

# Values often fall exactly on a threshold; this tolerance keeps rounding error from flipping the comparison.
TOLERANCE = 1e-9


def is_view() -> Column:
    return col("action").eqNullSafe(VIEW)


def is_like() -> Column:
    return col("action").eqNullSafe(LIKE)


def action_counts() -> list[Column]:
    """Return the ``views`` and ``likes`` count aggregates. Only exact matches on ``action`` are counted."""
    return [count_if(is_view()).alias("views"), count_if(is_like()).alias("likes")]


def action_flags() -> list[Column]:
    """Return ``views`` and ``likes`` as 0/1 indicators for each feed row."""
    return [
        is_view().cast("long").alias("views"),
        is_like().cast("long").alias("likes"),
    ]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def totals(column_names: Iterable[str]) -> list[Column]:
    """Apply ``total`` to each column, preserving its name."""
    return [total(name).alias(name) for name in column_names]


def reproducible_sum(value: Column) -> Column:
    """Sum doubles to 52 fractional bits, independently of row order and partitioning.

    Each value is split into three integer components, which sum exactly as doubles for over 100 million rows.
    """
    scale = float(2**26)
    high = rint(value)
    middle = rint((value - high) * scale)
    low = rint(((value - high) * scale - middle) * scale)
    return F.sum(high) + (F.sum(middle) + F.sum(low) / scale) / scale


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the floating-point quotient, or null when the denominator is 0."""
    return try_divide(numerator, denominator)


def ctr() -> Column:
    """Return likes per view. This can exceed 1, because a like may have no matching view."""
    return safe_divide("likes", "views")


def relative_deviation(value: Column | str, baseline: Column | str) -> Column:
    """Return the absolute deviation from the baseline as a fraction of the baseline."""
    return F.abs(1 - safe_divide(value, baseline))


def first_non_null(*columns: Column | str) -> Column:
    """Return the first non-null value, e.g. to coalesce the join keys of a full outer join."""
    return coalesce(*columns)
