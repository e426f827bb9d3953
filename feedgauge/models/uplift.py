"""Uplift model of how the treatment effect on like probability varies jointly with OS, gender and age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from feedgauge.cluster import checkpoint
from feedgauge.functions.labels import PROFILE_COLUMNS
from feedgauge.models.fitting import fit_logistic
from feedgauge.operators.filters import filter_arms
from feedgauge.operators.units import unit_metrics
from feedgauge.sources.schemas import BIGINT, DOUBLE, STRING, columns
from feedgauge.sources.tables import create_literal_df

COEFFICIENT_SCHEMA = columns(term=STRING, coefficient=DOUBLE, trials=BIGINT)

# Age is centred on this value and scaled to decades, so the main effects describe a typical user.
REFERENCE_AGE = 25
RIDGE_PER_TRIAL = 1e-12


def like_uplift_model(feed: DataFrame, control: int, treatment: int) -> DataFrame:
    """Fit a logistic regression of likes per view. Return one row per ``term``, or no rows if there are no views.

    ``treated`` is the treatment effect in log-odds; ``treated_ios``, ``treated_male`` and ``treated_age`` are its
    interactions with the profile features. Users with an incomplete profile are excluded.
    """
    units = unit_metrics(
        filter_arms(feed, (control, treatment)).dropna(subset=list(PROFILE_COLUMNS)),
        by=PROFILE_COLUMNS,
    )
    profile_features = {
        "ios": (col("os") == "iOS").cast("double"),
        "male": (col("gender") == 1).cast("double"),
        "age": (col("age").cast("double") - REFERENCE_AGE) / 10,
    }
    treated = (col("exp_group") == treatment).cast("double")
    terms = {"intercept": lit(1.0), **profile_features, "treated": treated}
    terms |= {
        f"treated_{name}": treated * term for name, term in profile_features.items()
    }
    binomial_counts = checkpoint(
        units.where(col("views") > 0)
        .withColumns(terms)
        .groupBy(*terms)
        .agg(
            F.sum("views").alias("trials"),
            F.sum(least("likes", "views")).alias("successes"),
        )
    )
    (trials,) = binomial_counts.agg(F.sum("trials")).first()
    if not trials:
        return create_literal_df(feed.sparkSession, [], COEFFICIENT_SCHEMA)
    coefficients = fit_logistic(
        binomial_counts, list(terms), ridge=RIDGE_PER_TRIAL * trials
    )
    rows = [
        (term, coefficient, trials) for term, coefficient in zip(terms, coefficients)
    ]
    return create_literal_df(feed.sparkSession, rows, COEFFICIENT_SCHEMA)
