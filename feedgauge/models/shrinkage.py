"""Empirical Bayes smoothing of user CTR, so that users with few views stop producing extreme values."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from feedgauge.cluster import checkpoint
from feedgauge.functions.distributions import log_gamma_sql
from feedgauge.models.fitting import CONVERGENCE_TOLERANCE, candidate_sums
from feedgauge.operators.activity import count_actions

# The three terms of the likelihood, with their signs.
COUNT_SIGNS = {"likes": 1, "skips": 1, "views": -1}

# The search runs over the prior's log-odds and the logarithm of its strength, within these limits.
LOWEST, HIGHEST = (-35.0, -14.0), (35.0, 21.0)

# One job tries a grid of this many steps to each side. Its centre comes first.
GRID_RADIUS = 4
GRID = np.array(
    list(product(sorted(range(-GRID_RADIUS, GRID_RADIUS + 1), key=abs), repeat=2))
)
FIRST_STEP, LAST_STEP = 2.0, 1e-4


def ctr_shrinkage(feed: DataFrame) -> DataFrame:
    """Each user with views, the beta prior ``alpha`` and ``beta`` fitted to all, and the ``smoothed_ctr``."""
    counted = count_actions(feed.where(col("user_id").isNotNull()), ["user_id"])
    users = checkpoint(
        counted.where(col("views") > 0).withColumn("likes", least("likes", "views"))
    )
    alpha, beta = fit_beta_prior(users)
    smoothed = (col("likes") + alpha) / (col("views") + alpha + beta)
    return users.withColumns(
        {"alpha": lit(alpha), "beta": lit(beta), "smoothed_ctr": smoothed}
    )


def fit_beta_prior(users: DataFrame) -> tuple[float, float]:
    """Maximize the beta-binomial likelihood of ``likes`` given ``views`` on a grid that moves and narrows.

    The likelihood has one term each in likes, in views without a like and in views. It needs only the three
    histograms, whose length grows with the square root of the number of events at most.
    """
    counts = users.withColumn("skips", col("views") - col("likes")).unpivot(
        [], list(COUNT_SIGNS), "fit", "amount"
    )
    histograms = checkpoint(
        counts.groupBy("fit", "amount").agg(count("*").alias("users"))
    )
    point, step = np.zeros(2), FIRST_STEP
    while step >= LAST_STEP:
        around = np.clip(point + step * GRID, LOWEST, HIGHEST)
        likelihoods = _log_likelihoods(histograms, *_beta_parameters(*around.T))
        best = np.argmax(
            likelihoods
            >= likelihoods.max() - CONVERGENCE_TOLERANCE * (1 + abs(likelihoods[0]))
        )
        at_the_edge = abs(GRID[best]).max() == GRID_RADIUS
        point = around[best]
        step = min(2 * step, FIRST_STEP) if at_the_edge else step / GRID_RADIUS
    alpha, beta = _beta_parameters(*point)
    return float(alpha), float(beta)


def _beta_parameters(
    log_odds: np.ndarray, log_strength: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    strength = np.exp(log_strength)
    return strength / (1 + np.exp(-log_odds)), strength / (1 + np.exp(log_odds))


def _log_likelihoods(
    histograms: DataFrame, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    candidates = {
        "fit": np.repeat(list(COUNT_SIGNS), len(alphas)),
        "start": np.concatenate((alphas, betas, alphas + betas)),
    }
    rising = {"rising": f"{log_gamma_sql('start + amount')} - {log_gamma_sql('start')}"}
    sums = candidate_sums(histograms, candidates, rising, ["users * rising"])
    return np.array(list(COUNT_SIGNS.values())) @ sums.reshape(len(COUNT_SIGNS), -1)
