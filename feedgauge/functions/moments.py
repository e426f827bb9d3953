"""Sample summary statistics, as structs of ``n``, ``mean`` and ``variance``.

Linearized likes and covariate-adjusted likes both have the form ``y - slope * x``, where the slope is
itself an aggregate over all users. Their statistics can be derived from six sums of ``y`` and ``x``, in a single
pass with no join. The sums use decimals, so they are exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, var_samp, when

from feedgauge.functions.measures import safe_divide, total

SUM_FIELDS = ("n", "x", "y", "xx", "xy", "yy")

# Relative tolerance below which the difference of two nearly equal doubles is treated as rounding error.
CANCELLATION_TOLERANCE = 1e-15


def summarize(value: Column, frequency: Column | None = None) -> Column:
    """Compute summary statistics of the non-null values, optionally weighted by ``frequency``.

    The variance of a constant sample is exactly 0.
    """
    if frequency is None:
        n = count(value)
        mean = avg(value)
        variance = var_samp(value)
    else:
        n = total(when(value.isNotNull(), frequency))
        summary = summary_from_sums(
            n, F.sum(frequency * value), F.sum(frequency * value * value)
        )
        mean = summary["mean"]
        variance = summary["variance"]
    variance = when((n > 1) & (F.min(value) == F.max(value)), 0.0).otherwise(variance)
    return struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))


def summary_from_sums(n: Column, sum_values: Column, sum_sq: Column) -> Column:
    """Compute summary statistics of ``n`` values from their sum and sum of squares."""
    sum_values = sum_values.cast("double")
    sum_sq = sum_sq.cast("double")
    centred_sum_sq = sum_sq - safe_divide(sum_values * sum_values, n)
    variance = safe_divide(
        when(centred_sum_sq <= CANCELLATION_TOLERANCE * sum_sq, 0.0).otherwise(
            centred_sum_sq
        ),
        n - 1,
    )
    return struct(
        n.alias("n"),
        safe_divide(sum_values, n).alias("mean"),
        variance.alias("variance"),
    )


def pair_sums(y: str, x: str, weight: Column) -> Column:
    """Compute the weighted sums in ``SUM_FIELDS`` for two integer columns. Rows with a null weight are ignored."""
    n, xs, ys = (column.cast("decimal(19, 0)") for column in (weight, col(x), col(y)))
    terms = (n, n * xs, n * ys, n * xs * xs, n * xs * ys, n * ys * ys)
    return struct(*(total(term).alias(name) for name, term in zip(SUM_FIELDS, terms)))


def merge_sums(sums: Column, window: WindowSpec | None = None) -> Column:
    """Merge ``pair_sums`` results, as an aggregate or over a window."""

    def sum_field(name: str) -> Column:
        field_total = F.sum(sums[name])
        return coalesce(
            field_total if window is None else field_total.over(window), lit(0)
        ).alias(name)

    return struct(*map(sum_field, SUM_FIELDS))


def _centred_cross_product(sums: Column, left: str, right: str) -> Column:
    return (sums["n"] * sums[left + right] - sums[left] * sums[right]).cast("double")


def ratio_slope(sums: Column) -> Column:
    """Return ``sum(y) / sum(x)``."""
    return safe_divide(sums["y"].cast("double"), sums["x"].cast("double"))


def regression_slope(sums: Column) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return safe_divide(
        _centred_cross_product(sums, "x", "y"), _centred_cross_product(sums, "x", "x")
    )


def residual_summary(sums: Column, slope: Column) -> Column:
    """Compute summary statistics of ``y - slope * x``. A null slope yields an empty sample."""
    n = sums["n"].cast("double")
    squared_terms = _centred_cross_product(
        sums, "y", "y"
    ) + slope * slope * _centred_cross_product(sums, "x", "x")
    scaled_variance = squared_terms - 2 * slope * _centred_cross_product(sums, "x", "y")
    return struct(
        when(slope.isNull(), 0).otherwise(sums["n"].cast("long")).alias("n"),
        safe_divide(sums["y"] - slope * sums["x"], n).alias("mean"),
        safe_divide(
            when(
                scaled_variance <= CANCELLATION_TOLERANCE * squared_terms, 0.0
            ).otherwise(scaled_variance),
            n * (n - 1),
        ).alias("variance"),
    )
