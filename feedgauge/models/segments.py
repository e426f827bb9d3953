"""Subgroup discovery: interpretable rules for the segments a treatment harms or helps, validated on a 50% holdout."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    log10,
    map_from_entries,
    row_number,
    signum,
    sort_array,
    sqrt,
    struct,
    when,
)

from feedgauge.cluster import Spill, broadcast_if_small
from feedgauge.functions.clock import DAYS_PER_WEEK
from feedgauge.functions.distributions import seeded_uniform
from feedgauge.functions.labels import PROFILE_COLUMNS, dimension_value
from feedgauge.functions.measures import ctr, safe_divide, total, totals
from feedgauge.functions.moments import summary_from_sums
from feedgauge.operators.events import ACTIVITY_MEASURES, activity_rows
from feedgauge.operators.filters import filter_attributed
from feedgauge.operators.units import (
    EXPERIMENT_KEY,
    SIDES,
    UNIT_KEY,
    experiment_events,
    is_on_side,
    pre_experiment_periods,
    unit_metrics,
    join_periods,
)
from feedgauge.operators.welch import SIGNIFICANCE, with_holm, with_welch

SEED = 7

# Complexity penalty: the minimum gain in the absolute t statistic that justifies an extra condition.
CONDITION_PENALTY = 1.0

# Minimum t statistic for a rule among the users not covered by a higher-ranked rule.
MIN_INDEPENDENT_EFFECT = 2.0

# Features that rules compare against a learned threshold.
NUMERIC_FEATURES = ("age", "earlier_views", "earlier_ctr", "earlier_messages")
THRESHOLDS_PER_FEATURE = 2

DATA_SPLITS = ("search", "holdout")
FINDING_KEY = ("experiment_id", "direction")
SUM_COLUMNS = ("n", "sum", "squares")


def harmed_segment_search(
    feed: DataFrame,
    messages: DataFrame,
    experiments: DataFrame,
    top_n: int = 3,
    min_users: int = 10,
    alpha: float = SIGNIFICANCE,
    pre_period_days: int = DAYS_PER_WEEK,
    seed: int = SEED,
) -> DataFrame:
    """Find each experiment's rules of up to two conditions with the most significant drop or lift in user CTR.

    Rules use the user profile and behaviour in the ``pre_period_days`` before the experiment. Thresholds are learned
    and rules are ranked by Welch's t on the search split, where a rule needs ``min_users`` in each arm. A rule must
    clearly outperform its parent rules, so an effect on all users is reported as ``everyone``. It must also have an
    effect on users not covered by higher-ranked rules, so harm to one segment is not attributed to all users.

    Selecting the best of many rules inflates their effects, so the holdout split provides an unbiased
    ``holdout_effect``. A rule is ``confirmed`` if its effect outside the higher-ranked rules has the same sign on the
    holdout and is significant after Holm correction.
    """
    split = when(seeded_uniform(seed, "user_id") < 0.5, "search").otherwise("holdout")
    units = Spill(
        _build_unit_features(feed, messages, experiments, pre_period_days).withColumn(
            "half", split
        )
    ).rows
    thresholds = Spill(
        _learn_thresholds(units.where(col("half") == "search"), min_users)
    )
    # Pre-aggregate units with identical conditions so that only their sums are replicated to each matching rule.
    segment_sums = Spill(
        units.join(
            broadcast_if_small(thresholds.rows, thresholds.count),
            "experiment_id",
            "left",
        )
        .groupBy(
            *EXPERIMENT_KEY, "exp_group", "half", array(*_conditions()).alias("answers")
        )
        .agg(*_ctr_sums())
    ).rows
    top_rules = Spill(_select_top_rules(_rule_tests(segment_sums), top_n, min_users))

    def matches_rule(conditions: Column) -> Column:
        return F.size(array_except(conditions, "answers")) == 0

    sums_with_rules = segment_sums.join(
        broadcast_if_small(top_rules.rows, top_rules.count), "experiment_id"
    )
    exclusive_tests = _test_groups(
        sums_with_rules.where(
            matches_rule(col("conditions")) & ~exists("better", matches_rule)
        ),
        "rule",
    )
    sign = signum("search.t")
    selected_rules = (
        top_rules.rows.join(
            exclusive_tests.toDF("experiment_id", "rule", "own_search", "own_holdout"),
            ["experiment_id", "rule"],
        )
        .where(
            (col("place") == 1) | (sign * col("own_search.t") >= MIN_INDEPENDENT_EFFECT)
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*FINDING_KEY).orderBy("place")),
        )
        .withColumn("p_value", col("own_holdout.p_value"))
    )
    is_confirmed = (col("p_adjusted") <= alpha) & (sign * col("own_holdout.t") > 0)
    return with_holm(selected_rules, family=["experiment_id"]).select(
        *FINDING_KEY,
        "place",
        "rule",
        *(
            col(name)[field].alias(f"{name}_{field}")
            for field in ("users", "effect")
            for name in DATA_SPLITS
        ),
        "p_adjusted",
        is_confirmed.eqNullSafe(True).alias("confirmed"),
    )


def _ctr_sums() -> list[Column]:
    value = col("ctr")
    return [
        expr.alias(name)
        for name, expr in zip(
            SUM_COLUMNS, (count("*"), F.sum(value), F.sum(value * value))
        )
    ]


def _ctr_summary(side: str, sum_fn: Callable[[Column], Column]) -> Column:
    """Return CTR summary statistics for one arm by aggregating ``SUM_COLUMNS`` with ``sum_fn``."""
    return summary_from_sums(
        *(sum_fn(when(is_on_side(side), col(name))) for name in SUM_COLUMNS)
    )


def _learn_thresholds(units: DataFrame, min_users: int) -> DataFrame:
    """Find the thresholds (``cuts``) per experiment and feature where the effect drops and rises most significantly.

    Features are rounded down to two significant digits, so each has at most a few hundred candidate thresholds.
    """
    value = col("value")
    decimals = 1 - floor(log10(value))
    rounded = when(
        value > 0, F.round(floor(value * F.pow(10, decimals)) / F.pow(10, decimals), 9)
    ).otherwise(0.0)
    asc_window, desc_window = (
        Window.partitionBy("experiment_id", "trait").orderBy(order)
        for order in ("cut", desc("cut"))
    )
    threshold_window = Window.partitionBy("experiment_id", "trait", "cut")
    sum_fns = {
        "above": lambda column: F.sum(column).over(desc_window),
        "below": lambda column: F.sum(column).over(asc_window)
        - coalesce(F.sum(column).over(threshold_window), lit(0)),
    }
    summaries = {
        f"{side}_{segment}": _ctr_summary(side, sum_fn)
        for side in SIDES
        for segment, sum_fn in sum_fns.items()
    }
    effect_above, effect_below = (
        col(f"treatment_{segment}.mean") - col(f"control_{segment}.mean")
        for segment in sum_fns
    )
    standard_error = sqrt(
        sum(safe_divide(f"{group}.variance", f"{group}.n") for group in summaries)
    )
    scored_threshold = struct(
        F.round(safe_divide(effect_above - effect_below, standard_error), 9), "cut"
    )
    return (
        units.unpivot(
            [*EXPERIMENT_KEY, "exp_group", "ctr"],
            list(NUMERIC_FEATURES),
            "trait",
            "value",
        )
        .where(value.isNotNull())
        .groupBy(*EXPERIMENT_KEY, "exp_group", "trait", rounded.alias("cut"))
        .agg(*_ctr_sums())
        .withColumns(summaries)
        .where(
            least(*(coalesce(f"{group}.n", lit(0)) for group in summaries)) >= min_users
        )
        .groupBy("experiment_id", "trait")
        .agg(
            sort_array(
                array_distinct(
                    array(F.min(scored_threshold).cut, F.max(scored_threshold).cut)
                )
            ).alias("cuts")
        )
        .groupBy("experiment_id")
        .agg(map_from_entries(collect_list(struct("trait", "cuts"))).alias("cuts"))
    )


def _select_top_rules(test_results: DataFrame, top_n: int, min_users: int) -> DataFrame:
    """Return the top rules per experiment and direction.

    Each row includes the rule's ``conditions`` and, in ``better``, those of the higher-ranked rules.
    """
    search = col("search")
    conditions = array_compact(array("first", "second"))
    candidates = (
        test_results.where((search["smaller_side"] >= min_users) & (search["t"] != 0))
        .withColumn("direction", when(search["t"] < 0, "harmed").otherwise("helped"))
        .withColumn(
            "strength", F.abs(search["t"]) - CONDITION_PENALTY * F.size(conditions)
        )
        .withColumn(
            "rule", concat_ws(" and ", coalesce("first", lit("everyone")), "second")
        )
    )
    rank_window = Window.partitionBy(*FINDING_KEY).orderBy(
        desc("strength"), length("rule"), "rule"
    )
    return (
        _prune_redundant_rules(candidates)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .withColumn("conditions", conditions)
        .withColumn(
            "better",
            collect_list("conditions").over(
                rank_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that score lower than ``everyone`` or than either of their conditions alone."""
    strength = col("strength")
    first = col("first")
    second = col("second")

    def get_parent_strength(is_parent: Column, *partition_columns: Column) -> Column:
        return F.max(when(is_parent, strength)).over(
            Window.partitionBy(*FINDING_KEY, *partition_columns)
        )

    min_strength = greatest(
        get_parent_strength(first.isNull()),
        get_parent_strength(second.isNull(), first),
        get_parent_strength(second.isNull(), coalesce(second, first)),
        lit(0.0),
    )
    return rules.withColumn("to_beat", min_strength).where(strength >= col("to_beat"))


def _build_unit_features(
    feed: DataFrame, messages: DataFrame, experiments: DataFrame, pre_period_days: int
) -> DataFrame:
    """Return the units that have views, with their primary profile (by view count) and pre-experiment activity."""
    primary_profile = F.max(struct("views", *PROFILE_COLUMNS)).alias("profile")
    units = (
        unit_metrics(
            experiment_events(feed, experiments), by=(*EXPERIMENT_KEY, *PROFILE_COLUMNS)
        )
        .groupBy(*EXPERIMENT_KEY, *UNIT_KEY)
        .agg(primary_profile, *totals(("views", "likes")))
        .where(col("views") > 0)
        .select(
            *EXPERIMENT_KEY,
            *UNIT_KEY,
            *(f"profile.{name}" for name in PROFILE_COLUMNS),
            ctr().alias("ctr"),
        )
    )
    pre_period_activity = (
        join_periods(
            filter_attributed(activity_rows(feed, messages)),
            pre_experiment_periods(experiments, pre_period_days),
        )
        .groupBy("experiment_id", "user_id")
        .agg(*(total(name).alias(f"earlier_{name}") for name in ACTIVITY_MEASURES))
    )
    features = units.join(pre_period_activity, ["experiment_id", "user_id"], "left")
    filled_features = features.fillna(
        0, [f"earlier_{name}" for name in ACTIVITY_MEASURES]
    )
    return filled_features.withColumn(
        "earlier_ctr", safe_divide("earlier_likes", "earlier_views")
    )


def _conditions() -> list[Column]:
    """Return the label of the condition a unit satisfies for each categorical feature and threshold; null if unknown."""
    labels = [
        concat(lit(f"{name} = "), dimension_value(name)) for name in ("os", "gender")
    ]
    for feature, i in product(NUMERIC_FEATURES, range(THRESHOLDS_PER_FEATURE)):
        threshold = get(col("cuts")[feature], i)
        comparison = when(col(feature) < threshold, f"{feature} < ").when(
            col(feature) >= threshold, f"{feature} >= "
        )
        labels.append(
            concat(
                comparison,
                call_function("format_number", threshold, lit("0.#########")),
            )
        )
    return labels


def _rule_tests(segment_sums: DataFrame) -> DataFrame:
    """Run ``_test_groups`` for every candidate rule, keyed by its ``first`` and ``second`` conditions."""
    condition_exprs = [f"answers[{i}]" for i in range(len(_conditions()))]
    rule_exprs = (
        f"array({', '.join(rule)})"
        for size in range(3)
        for rule in combinations(condition_exprs, size)
    )
    matches = segment_sums.withColumn(
        "met", explode(F.expr(f"array({', '.join(rule_exprs)})"))
    )
    valid_matches = matches.where(
        forall("met", lambda condition: condition.isNotNull())
    )
    return _test_groups(
        valid_matches.withColumns({"first": get("met", 0), "second": get("met", 1)}),
        "first",
        "second",
    )


def _test_groups(sums: DataFrame, *by: str) -> DataFrame:
    """Run Welch's t-test on the ``search`` and ``holdout`` splits, returning one row per experiment and group."""
    summaries = sums.groupBy("experiment_id", *by, "half").agg(
        *(_ctr_summary(side, total).alias(side) for side in SIDES)
    )
    test_result = struct(
        (col("users_control") + col("users_treatment")).alias("users"),
        least("users_control", "users_treatment").alias("smaller_side"),
        col("difference").alias("effect"),
        F.round("t", 9).alias("t"),
        "p_value",
    )
    split_results = (
        F.max(when(col("half") == name, test_result)).alias(name)
        for name in DATA_SPLITS
    )
    return with_welch(summaries).groupBy("experiment_id", *by).agg(*split_results)
