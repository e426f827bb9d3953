"""Experiment units: one row per arm and user, with ``views``, ``likes`` and ``ctr``.

A user seen in two arms is a unit in each, with that arm's events only. *Compared* units also carry the
``control_arm`` and ``treatment_arm`` of a comparison, and occur once for each comparison they are in.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    date_sub,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from feedgauge.cluster import broadcast_if_small
from feedgauge.functions.clock import DAYS_PER_WEEK, DateRange
from feedgauge.functions.measures import action_flags, ctr, safe_divide, total, totals
from feedgauge.functions.moments import pair_sums, ratio_slope, residual_summary
from feedgauge.operators.activity import count_actions
from feedgauge.operators.events import with_date
from feedgauge.operators.filters import filter_arms, filter_date_range

UNIT_KEY = ("exp_group", "user_id")
ARM_PAIR = ("control_arm", "treatment_arm")
EXPERIMENT_KEY = ("experiment_id", *ARM_PAIR)
SIDES = ("control", "treatment")
FEED_METRICS = ("views", "likes", "ctr")
LINEARIZED = "linearized_likes"

# Short enough that few periods share a stretch, long enough that an open-ended one stays a short list.
RANGE_JOIN_BIN_DAYS = 64

# A control arm and a treatment arm.
ArmPair = tuple[int, int]


def is_on_side(side: str) -> Column:
    """Whether a compared unit is on side ``control`` or ``treatment``."""
    return col("exp_group") == col(f"{side}_arm")


def explode_compared_arms() -> Column:
    """A generator of the arms of a comparison."""
    return explode(array_distinct(array(*ARM_PAIR)))


def filter_assigned_events(feed: DataFrame) -> DataFrame:
    """The feed events that belong to a unit."""
    return feed.where(col("exp_group").isNotNull() & col("user_id").isNotNull())


def unit_metrics(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The units of all given events, separately per group. Users with only other actions have zeros."""
    return count_actions(filter_assigned_events(feed), [*by, *UNIT_KEY]).select(
        *by, *UNIT_KEY, "likes", "views", ctr().alias("ctr")
    )


def user_experiment_metrics(
    feed: DataFrame, period: DateRange, arms: Iterable[int] | None = None
) -> DataFrame:
    """The units of a period, in the given arms or in all."""
    events = filter_date_range(feed, period)
    return unit_metrics(events if arms is None else filter_arms(events, arms))


def unit_count(units: DataFrame) -> Column:
    """How many units a row stands for: one, unless the rows are ``unit_cells``."""
    return col("users") if "users" in units.columns else lit(1)


def unit_cells(units: DataFrame) -> DataFrame:
    """The units with the same arm, likes and views as one row of ``users``. There are far fewer of these than users."""
    return units.groupBy("exp_group", "likes", "views").agg(
        F.sum(unit_count(units)).alias("users"), ctr().alias("ctr")
    )


def explode_arm_pairs(pairs: Sequence[ArmPair]) -> Column:
    """A generator of the ``control_arm`` and ``treatment_arm`` of each listed pair."""
    listed = (
        struct(*(lit(arm).alias(name) for name, arm in zip(ARM_PAIR, pair)))
        for pair in pairs
    )
    return inline(array_distinct(array(*listed)))


def compare_arms(units: DataFrame, pairs: Sequence[ArmPair]) -> DataFrame:
    """Compared units for some pairs of control and treatment arm."""
    return units.select(explode_arm_pairs(pairs), "*").where(
        is_on_side("control") | is_on_side("treatment")
    )


def join_periods(
    events: DataFrame, periods: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each event to the rows of ``periods`` whose ``first_date`` and ``last_date`` cover its ``date``.

    A period is listed under each stretch of the calendar that it touches, which makes this an equi-join.
    One lookup gives the periods' span, which limits the scan, and that list's size, for the broadcast.
    """

    def stretch(day: str) -> Column:
        return floor(unix_date(day) / RANGE_JOIN_BIN_DAYS)

    listed = periods.withColumn(
        "stretch", explode(sequence(stretch("first_date"), stretch("last_date")))
    )
    first, last, rows = listed.select(
        F.min("first_date"), F.max("last_date"), count("*")
    ).first()
    spanned = (
        filter_date_range(events, DateRange(first, last))
        if rows
        else events.where(lit(False))
    )
    return (
        with_date(spanned)
        .withColumn("stretch", stretch("date"))
        .join(broadcast_if_small(listed, rows), ["stretch", *on])
        .where(col("date").between(col("first_date"), col("last_date")))
    )


def pre_experiment_periods(
    experiments: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """For each experiment, the period of the ``days`` before it began."""
    return experiments.select(
        "experiment_id",
        date_sub("first_date", days).alias("first_date"),
        date_sub("first_date", 1).alias("last_date"),
    )


def experiment_events(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Each feed event once per registered experiment whose period and arms it falls in."""
    arms = experiments.select(
        *EXPERIMENT_KEY,
        "first_date",
        "last_date",
        explode_compared_arms().alias("exp_group"),
    )
    return join_periods(filter_assigned_events(feed), arms, on=["exp_group"])


def experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """The compared units of all registered experiments, from one scan of the feed."""
    return unit_metrics(experiment_events(feed, experiments), by=EXPERIMENT_KEY)


def pooled_ctr(units: DataFrame) -> DataFrame:
    """Each arm's total likes over total views, beside the mean of its users' CTRs.

    Views of one user are not independent trials, so ``standard_error`` comes from the variation between
    users, by the delta method.
    """
    sums = col("sums")
    arms = units.groupBy("exp_group").agg(
        pair_sums("likes", "views", lit(1)).alias("sums"),
        avg("ctr").alias("mean_user_ctr"),
    )
    residuals = residual_summary(sums, col("pooled_ctr"))
    return arms.withColumn("pooled_ctr", ratio_slope(sums)).select(
        "exp_group",
        sums["n"].cast("long").alias("users"),
        sums["x"].cast("long").alias("views"),
        sums["y"].cast("long").alias("likes"),
        "pooled_ctr",
        "mean_user_ctr",
        safe_divide(sqrt(residuals["variance"] * residuals["n"]), sums["x"]).alias(
            "standard_error"
        ),
    )


def linearize(compared: DataFrame, by: Sequence[str], comparisons: int) -> DataFrame:
    """Add the ``control_ctr`` of each comparison and ``linearized_likes``: likes beyond what it predicts.

    Unlike a user's CTR, this weighs users by their views, so its mean moves with the pooled CTR.
    ``by`` identifies a comparison, and there are at most ``comparisons`` of them.
    """
    in_control = (
        total(when(is_on_side("control"), col(name) * unit_count(compared)))
        .cast("double")
        .alias(f"control_{name}")
        for name in ("likes", "views")
    )
    controls = compared.groupBy(*by).agg(*in_control)
    # Over a common denominator, equal values come out as equal doubles.
    surplus = col("likes") * col("control_views") - col("views") * col("control_likes")
    return compared.join(broadcast_if_small(controls, comparisons), list(by)).select(
        *compared.columns,
        safe_divide("control_likes", "control_views").alias("control_ctr"),
        safe_divide(surplus, "control_views").alias("linearized_likes"),
    )


def side_totals(compared: DataFrame) -> DataFrame:
    """One row with each side's number of units and pooled CTR."""

    def of(side: str, amount: Column | int) -> Column:
        return total(when(is_on_side(side), unit_count(compared) * amount))

    users = (of(side, 1).alias(f"users_{side}") for side in SIDES)
    rates = (
        safe_divide(of(side, col("likes")), of(side, col("views"))).alias(f"ctr_{side}")
        for side in SIDES
    )
    return compared.select(*users, *rates)


def to_unit_totals(feed: DataFrame) -> DataFrame:
    """Each event with a time as the totals of a unit that has only this event."""
    times = (col("time").alias(name) for name in ("first_time", "last_time"))
    return (
        filter_assigned_events(feed)
        .where(col("time").isNotNull())
        .select(*UNIT_KEY, *action_flags(), *times)
    )


def merge_unit_totals(parts: DataFrame) -> DataFrame:
    """Each unit's counts and its ``first_time`` and ``last_time``, from ``unit_tallies`` or earlier totals."""
    times = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    merged = parts.groupBy(*UNIT_KEY).agg(*totals(("views", "likes")), *times)
    return merged.select(
        *UNIT_KEY, "views", "likes", ctr().alias("ctr"), "first_time", "last_time"
    )
