"""Two hidden groups of users with different like rates, to size the part that a treatment harms."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least

from feedgauge.cluster import checkpoint
from feedgauge.models.fitting import (
    candidate_sums,
    products,
    softplus,
    to_symmetric_matrices,
)
from feedgauge.operators.filters import filter_arms
from feedgauge.sources.schemas import BIGINT, DOUBLE, INT, columns
from feedgauge.sources.tables import create_literal_df

FIT_SCHEMA = columns(
    exp_group=INT,
    users=BIGINT,
    share_low=DOUBLE,
    rate_low=DOUBLE,
    rate_high=DOUBLE,
    mean_log_likelihood=DOUBLE,
)

# Every two of these distances from the pooled rate, in log-odds, make one starting point.
START_OFFSETS = (-6, -2, -0.8, -0.2, 0.2, 0.8, 2, 6)

# How much of the information that the hidden groups cost a step takes into account. All of it makes Newton's step.
DAMPING_FACTORS = (1, 0.99, 0.9, 0.6)

# A start has converged once its best step gains less log-likelihood per user than this.
CONVERGENCE_TOLERANCE = 1e-7
MAX_LOG_ODDS = 34.0
EPSILON = 1e-100

# The log-odds of being in the first group, and of a like in the first and in the second.
PARAMETERS = ("share", "one", "other")

_DERIVED_COLUMNS = {
    "in_one": f"-{softplus('-share')} - likes * {softplus('-one')} - (views - likes) * {softplus('one')}",
    "in_other": f"-{softplus('share')} - likes * {softplus('-other')} - (views - likes) * {softplus('other')}",
    "in_either": "greatest(in_one, in_other) + log1p(exp(-abs(in_one - in_other)))",
    "ones": "users * exp(in_one - in_either)",
    "others": "users * exp(in_other - in_either)",
    "pull_one": "likes - views / (1 + exp(-one))",
    "pull_other": "views / (1 + exp(-other)) - likes",
}
_SUM_TERMS = [
    "users * in_either",
    *("ones", "ones * likes", "others * likes"),
    *("others", "ones * (views - likes)", "others * (views - likes)"),
    *products("ones * others / users", ("1", "pull_one", "pull_other")),
]


def ctr_mixture(units: DataFrame, arms: Sequence[int]) -> DataFrame:
    """Fit a mixture of two binomials to each arm's units with views. Likes are capped at views."""
    viewers = (
        filter_arms(units, arms)
        .where(col("views") > 0)
        .withColumn("likes", least("likes", "views"))
    )
    cells = checkpoint(
        viewers.groupBy(col("exp_group").alias("fit"), "likes", "views").agg(
            count("*").alias("users")
        )
    )
    sums = candidate_sums(
        cells,
        {"fit": np.array(arms)},
        {},
        ["users", "users * likes", "users * (views - likes)"],
    )
    arms, (users, likes, skips) = np.array(arms)[sums[:, 0] > 0], sums[sums[:, 0] > 0].T
    offsets = np.array(list(combinations(START_OFFSETS, 2)))
    arm_of = np.repeat(np.arange(len(arms)), len(offsets))
    rates = np.log((likes + 0.5) / (skips + 0.5))[arm_of, None] + np.tile(
        offsets, (len(arms), 1)
    )
    points, likelihoods = _maximize_likelihood(
        cells,
        arms[arm_of],
        np.insert(rates, 0, 0, axis=1),
        CONVERGENCE_TOLERANCE * users[arm_of],
    )

    fits = []
    for number, arm in enumerate(arms.tolist()):
        means = likelihoods[arm_of == number] / users[number]
        ends = points[arm_of == number]
        best = np.argmax(means >= means.max() - CONVERGENCE_TOLERANCE)
        share, one, other = ends[best]
        chances = _sigmoid(
            np.array([share, one, other] if one <= other else [-share, other, one])
        )
        fits.append((arm, round(users[number]), *chances, means[best]))
    return create_literal_df(units.sparkSession, fits, FIT_SCHEMA)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _maximize_likelihood(
    cells: DataFrame, arms: np.ndarray, starts: np.ndarray, enough: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Move every start uphill until it has converged; one heavy account can make several peaks.

    One job tries the possible steps of all starts of all arms. Likelihoods only rise and are bounded, so this ends.
    """
    points = starts.copy()
    likelihoods = np.full(len(starts), -np.inf)
    moving = np.arange(len(starts))
    attempts = starts[:, None]
    while len(moving):
        candidates = dict(
            zip(PARAMETERS, attempts.reshape(-1, 3).T),
            fit=np.repeat(arms[moving], attempts.shape[1]),
        )
        sums = candidate_sums(cells, candidates, _DERIVED_COLUMNS, _SUM_TERMS).reshape(
            *attempts.shape[:2], -1
        )
        best = np.arange(len(moving)), sums[..., 0].argmax(axis=1)
        sums = sums[best]
        gaining = sums[:, 0] - likelihoods[moving] >= enough[moving]
        points[moving], likelihoods[moving] = attempts[best], sums[:, 0]
        moving = moving[gaining]
        attempts = _steps(points[moving], sums[gaining])
    return points, likelihoods


def _steps(points: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """From each point, the step of expectation-maximization, which is safe, and bolder ones (Louis, 1982)."""
    successes = sums[:, 1:4]
    failures = sums[:, 4:7]
    missing = to_symmetric_matrices(sums[:, 7:], 3)
    gradient = successes * _sigmoid(-points) - failures * _sigmoid(points)
    scale = np.sqrt(
        (successes + failures) * _sigmoid(points) * _sigmoid(-points) + EPSILON
    )
    lost_shares, directions = np.linalg.eigh(
        missing / scale[:, None] / scale[..., None]
    )
    along = directions.mT @ (gradient / scale)[..., None]
    steps = [np.log(successes + EPSILON) - np.log(failures + EPSILON)]
    for boldness in DAMPING_FACTORS:
        # Without the absolute value, a saddle would attract the step.
        curvature = np.maximum(abs(1 - boldness * lost_shares), 1e-6)
        steps.append(
            points + (directions @ (along / curvature[..., None]))[..., 0] / scale
        )
    return np.clip(np.stack(steps, axis=1), -MAX_LOG_ODDS, MAX_LOG_ODDS)
