"""Maximum likelihood estimation on frequency tables.

Users with identical counts contribute identical likelihood terms, so Spark first aggregates them into one weighted row.
The optimizer then collects only sums over those rows, and the number of sums depends only on the parameter count.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, inline, lit

from feedgauge.functions.measures import reproducible_sum

# A relative log-likelihood improvement below this tolerance may be just rounding error.
CONVERGENCE_TOLERANCE = 1e-12

# Newton step multipliers for the line search, evaluated in one job. Larger ones speed up fits with no finite optimum.
STEP_LENGTHS = np.array([1, 2, 4, 1 / 2, 1 / 8, 1 / 64, 1 / 4096])


def softplus(value: str) -> str:
    """Return an overflow-safe SQL expression for ``ln(1 + exp(value))``."""
    return f"(greatest({value}, 0) + log1p(exp(-abs({value}))))"


def candidate_sums(
    freq_df: DataFrame,
    candidates: Mapping[str, np.ndarray],
    derived_cols: Mapping[str, str],
    terms: Sequence[str],
) -> np.ndarray:
    """Sum each SQL term over the frequency table for every candidate parameter set, in a single job.

    ``candidates`` holds one array per parameter, and its ``fit`` array selects the rows each candidate applies to. The
    candidate count is set by the optimizer, independent of data size. Candidates enter the query plan as one literal,
    so every iteration reuses the same generated code. ``derived_cols`` are added in order, before evaluating the terms.
    """
    num_candidates = len(candidates["fit"])
    parameters = sorted(candidates.keys() - {"fit"})
    by_fit = defaultdict(list)
    for index, fit in enumerate(candidates["fit"]):
        by_fit[str(fit)].append(
            {"candidate": index}
            | {name: candidates[name][index] for name in parameters}
        )
    fields = "".join(f", {name}: double" for name in parameters)
    candidate_map = from_json(
        lit(json.dumps(by_fit)), f"map<string, array<struct<candidate: int{fields}>>>"
    )
    rows = freq_df.select("*", inline(candidate_map[col("fit").cast("string")]))
    for name, expression in derived_cols.items():
        rows = rows.selectExpr("*", f"{expression} AS {name}")
    values = rows.selectExpr(
        "candidate", f"posexplode(cast(array({', '.join(terms)}) AS array<double>))"
    )
    sums = np.zeros((num_candidates, len(terms)))
    for candidate, term, value in (
        values.groupBy("candidate", "pos").agg(reproducible_sum(col("col"))).collect()
    ):
        sums[candidate, term] = value
    return sums


def products(weight: str, factors: Sequence[str]) -> list[str]:
    """Return SQL expressions for the upper triangle of the weighted outer product of ``factors``."""
    return [
        f"{weight} * {left} * {right}"
        for left, right in combinations_with_replacement(factors, 2)
    ]


def to_symmetric_matrices(triangles: np.ndarray, size: int) -> np.ndarray:
    """Expand flattened upper triangles, ordered as in ``products``, into full symmetric matrices."""
    matrices, (rows, columns) = np.zeros(
        (*triangles.shape[:-1], size, size)
    ), np.triu_indices(size)
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices


def fit_logistic(
    freq_df: DataFrame, features: Sequence[str], ridge: float
) -> np.ndarray:
    """Fit a logistic regression of ``successes`` out of ``trials`` by Newton's method and return the coefficients.

    The ``ridge`` penalty keeps them finite when a feature is constant or perfectly separates the outcomes. ``freq_df``
    is scanned once per iteration, so it should be checkpointed.
    """
    num_features = len(features)
    freq_df = freq_df.withColumn("fit", lit(0))
    derived_cols = {
        "odds": " + ".join(f"{name} * of_{name}" for name in features),
        "log_success": f"-{softplus('-odds')}",
        "log_failure": f"-{softplus('odds')}",
        "surprise": "successes * exp(log_failure) - (trials - successes) * exp(log_success)",
        "weight": "trials * exp(log_success + log_failure)",
    }
    sum_exprs = ["successes * log_success + (trials - successes) * log_failure"]
    sum_exprs += [f"surprise * {name}" for name in features] + products(
        "weight", features
    )

    coefficients, log_likelihood, proposals = (
        np.zeros(num_features),
        -np.inf,
        np.zeros((1, num_features)),
    )
    while True:
        candidates = {"fit": np.zeros(len(proposals), int)} | {
            f"of_{name}": values for name, values in zip(features, proposals.T)
        }
        sums = candidate_sums(freq_df, candidates, derived_cols, sum_exprs)
        penalized = sums[:, 0] - ridge / 2 * (proposals * proposals).sum(axis=1)
        best = penalized.argmax()
        if penalized[best] <= log_likelihood:
            return coefficients
        coefficients = proposals[best]
        log_likelihood = penalized[best]
        gradient = sums[best, 1 : num_features + 1] - ridge * coefficients
        hessian = to_symmetric_matrices(
            sums[best, num_features + 1 :], num_features
        ) + ridge * np.eye(num_features)
        scale = np.sqrt(np.diag(hessian))
        step = (
            np.linalg.lstsq(
                hessian / np.outer(scale, scale), gradient / scale, rcond=None
            )[0]
            / scale
        )
        if gradient @ step <= CONVERGENCE_TOLERANCE * (1 + abs(log_likelihood)):
            return coefficients + step
        proposals = coefficients + np.outer(STEP_LENGTHS, step)
