"""Tail probabilities and deterministic random sampling."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reflect, shiftrightunsigned, when, xxhash64

# Apache Commons Math ships with Spark, so special functions need no Python worker.
SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Truncated at 17: the remaining Poisson(1) tail probability is below double precision.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return reflect(
        lit(f"{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), lit(method), *double_args
    ).cast("double")


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value P(|T| >= |t|) under Student's t-distribution, or null if either argument is null.

    Uses the central mass near 0 and the tail mass elsewhere, to avoid precision loss in ``1 - x``.
    """
    t_squared, half = t * t, lit(0.5)
    central_mass = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_mass = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return when(
        t.isNotNull() & dof.isNotNull(),
        when(t_squared < 1, 1 - central_mass).otherwise(tail_mass),
    )


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value P(|Z| >= |z|) under the standard normal distribution, or null if ``z`` is null."""
    return when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def log_gamma_sql(value: str) -> str:
    """Build a SQL expression for the log-gamma function of a positive value."""
    return f"double(reflect('{SPECIAL_FUNCTIONS_PACKAGE}.Gamma', 'logGamma', double({value})))"


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials`` trials with success probability ``p``."""
    lower_tail = _call_special_function(
        "Beta", "regularizedBeta", lit(1 - p), trials - successes, successes + 1
    )
    return when(successes < trials, lower_tail).when(successes >= trials, 1.0)


def seeded_hash(seed: Column | int, *keys: Column | str) -> Column:
    """Return a 64-bit hash of the seed and keys. It is deterministic across task retries."""
    return xxhash64(lit(seed).cast("long"), *keys)


def seeded_uniform(seed: Column | int, *keys: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)


def poisson_from_uniform(uniform: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) sample by inverse transform sampling."""
    sample = when(uniform < POISSON_CDF[0], 0)
    for count, cumulative_probability in enumerate(POISSON_CDF[1:], start=1):
        sample = sample.when(uniform < cumulative_probability, count)
    return sample.otherwise(len(POISSON_CDF))
