"""Churn prediction: which of a week's active users will be inactive on both services the following week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    inline,
    lit,
    log,
    log1p,
    log2,
    struct,
    when,
)

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import DateRange
from feedgauge.functions.measures import total
from feedgauge.models.fitting import fit_logistic
from feedgauge.operators.audience import visits
from feedgauge.operators.filters import filter_date_range

RIDGE = 1.0


def churn_risk(
    feed: DataFrame, messages: DataFrame, week: DateRange, training_weeks: int = 1
) -> DataFrame:
    """Return ``active_days``, predicted ``risk`` and the observed ``churned`` label for each user active in ``week``.

    A logistic regression is trained on users from the preceding ``training_weeks``, whose labels are known by the end
    of ``week``. Features cover one week and the week before it, which bounds how much history is read. Events after
    ``week`` are used only to populate ``churned``.
    """
    earlier_weeks = [
        week.shifted(-week.days * lag) for lag in range(1, training_weeks + 1)
    ]
    date_range = DateRange(
        earlier_weeks[-1].shifted(-week.days).first, week.shifted(week.days).last
    )
    events = visits(filter_date_range(feed, date_range)).unionByName(
        visits(filter_date_range(messages, date_range))
    )
    user_days = events.groupBy("user_id", "date").agg(count("*").alias("events"))
    history_cols = array(*map(_activity_history, earlier_weeks)).alias(
        "earlier"
    ), _activity_history(week).alias("current")
    users = checkpoint(user_days.groupBy("user_id").agg(*history_cols))
    is_active = col("active_days") > 0
    features = _feature_columns()
    training_df = checkpoint(
        users.select(inline("earlier"))
        .where(is_active)
        .withColumns(features)
        .groupBy(*features)
        .agg(count("*").alias("trials"), count_if("churned").alias("successes"))
    )
    coefficients = fit_logistic(training_df, list(features), RIDGE).tolist()
    log_odds = sum(
        (feature * weight for feature, weight in zip(features.values(), coefficients)),
        lit(0.0),
    )
    active_users = users.select("user_id", "current.*").where(is_active)
    return active_users.select(
        "user_id", "active_days", "churned", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _activity_history(week: DateRange) -> Column:
    """Aggregate a user's daily activity into a struct of metrics as of the end of ``week``, plus the churn label."""

    def in_period(period: DateRange) -> Column:
        return col("date").between(period.first, period.last)

    return struct(
        count_if(in_period(week)).cast("int").alias("active_days"),
        count_if(in_period(week.shifted(-week.days))).alias("days_before"),
        F.min(when(in_period(week), datediff(lit(week.last), "date"))).alias(
            "days_silent"
        ),
        total(when(in_period(week), col("events"))).alias("events"),
        (count_if(in_period(week.shifted(week.days))) == 0).alias("churned"),
    )


def _feature_columns() -> dict[str, Column]:
    """Build the feature columns. Their low cardinality limits the training table to a few thousand rows at any scale."""
    log_total_active_days = log(col("active_days") + col("days_before"))
    return {
        "intercept": lit(1.0),
        "frequency": log("active_days"),
        "frequency_before": log1p("days_before"),
        "volume": floor(log2("events")),
        "silence": col("days_silent"),
        "broken_habit": col("days_silent") * log_total_active_days,
    }
