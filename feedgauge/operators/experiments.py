"""Statistical tests of experiment effects.

Each test is computed from a few sums aggregated per experiment, so the few, very large arms are never shuffled
into a single task. Every listed experiment appears in the output, even if it has no units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sqrt,
    when,
)

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import DAYS_PER_WEEK, date_sequence
from feedgauge.functions.distributions import normal_p_value
from feedgauge.functions.labels import SLICE_COLUMNS, explode_cases
from feedgauge.functions.measures import action_counts, ctr, is_like, safe_divide, total
from feedgauge.functions.moments import (
    merge_sums,
    pair_sums,
    ratio_slope,
    regression_slope,
    residual_summary,
    summarize,
)
from feedgauge.operators.activity import count_actions
from feedgauge.operators.engagement import SENT_MEASURES
from feedgauge.operators.events import aggregate_by_slice
from feedgauge.operators.filters import filter_arms, filter_attributed
from feedgauge.operators.ranking import value_block, with_preceding_weight
from feedgauge.operators.units import (
    EXPERIMENT_KEY,
    FEED_METRICS,
    LINEARIZED,
    SIDES,
    UNIT_KEY,
    ArmPair,
    filter_assigned_events,
    compare_arms,
    explode_arm_pairs,
    experiment_events,
    experiment_units,
    is_on_side,
    pre_experiment_periods,
    unit_count,
    join_periods,
)
from feedgauge.operators.welch import TEST_COLUMNS, welch_ttest, with_welch

# Sum of the normal quantiles for a two-sided significance level of 0.05 and a power of 0.8.
MDE_MULTIPLIER = 2.801585


def _side_sums(y: str, x: str, weight: Column | int = 1) -> list[Column]:
    """Build the ``control_sums`` and ``treatment_sums`` aggregate expressions."""
    return [
        pair_sums(y, x, when(is_on_side(side), weight)).alias(f"{side}_sums")
        for side in SIDES
    ]


def _residuals(slope: Column) -> dict[str, Column]:
    """Compute summary statistics of ``y - slope * x`` from each side's sums."""
    return {side: residual_summary(col(f"{side}_sums"), slope) for side in SIDES}


def _linearized() -> dict[str, Column]:
    """Compute summary statistics of linearized likes from each side's sums of likes and views."""
    return _residuals(ratio_slope(col("control_sums")))


def _left_join_results(experiments: DataFrame, results: DataFrame) -> DataFrame:
    return experiments.select("experiment_id").join(results, "experiment_id", "left")


def scorecard(
    units: DataFrame, comparisons: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test for each comparison and metric, and report the ``control_ctr``.

    ``comparisons`` holds the key columns of the comparisons to report. Each metric is a column of ``units`` or
    ``linearized_likes``. The units may be pre-aggregated as ``unit_cells``.
    """
    keys = comparisons.columns
    weight = col("users") if "users" in units.columns else None
    metric_sides = [
        (metric, side) for metric in metrics if metric != LINEARIZED for side in SIDES
    ]
    summaries = units.groupBy(*keys).agg(
        *_side_sums("likes", "views", unit_count(units)),
        *(
            summarize(when(is_on_side(side), col(metric)), weight).alias(
                f"{side}_{metric}"
            )
            for metric, side in metric_sides
        ),
    )
    cases = {
        metric: (
            _linearized()
            if metric == LINEARIZED
            else {side: col(f"{side}_{metric}") for side in SIDES}
        )
        for metric in metrics
    }
    metric_summaries = comparisons.join(summaries, keys, "left").select(
        *keys,
        ratio_slope(col("control_sums")).alias("control_ctr"),
        explode_cases("metric", cases),
    )
    return with_welch(metric_summaries).select(
        *keys, "metric", "control_ctr", *TEST_COLUMNS
    )


def compare_sensitivity(units: DataFrame, pairs: Sequence[ArmPair]) -> DataFrame:
    """Test both user CTR and linearized likes for each pair of control and treatment arms."""
    comparisons = units.sparkSession.range(1).select(explode_arm_pairs(pairs))
    return scorecard(compare_arms(units, pairs), comparisons, ("ctr", LINEARIZED))


def experiment_scorecard(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Test every registered experiment on views, likes, CTR and linearized likes."""
    units = experiment_units(feed, experiments)
    return scorecard(
        units, experiments.select("experiment_id"), (*FEED_METRICS, LINEARIZED)
    ).drop("control_ctr")


def with_messages_sent(
    units: DataFrame, messages: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Add the ``messages_sent`` and distinct receivers (``users_sent``) of each unit during its experiment."""
    sent_counts = (
        join_periods(
            filter_attributed(messages),
            experiments.select("experiment_id", "first_date", "last_date"),
        )
        .groupBy("experiment_id", "user_id")
        .agg(
            count("*").alias("messages_sent"),
            count_distinct("receiver_id").alias("users_sent"),
        )
    )
    return units.join(sent_counts, ["experiment_id", "user_id"], "left").fillna(
        0, list(SENT_MEASURES)
    )


def messaging_guardrail_test(
    feed: DataFrame, messages: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Test whether a feed experiment changes how many messages its users send, and to how many people."""
    units = with_messages_sent(
        experiment_units(feed, experiments), messages, experiments
    )
    return scorecard(units, experiments.select("experiment_id"), SENT_MEASURES).drop(
        "control_ctr"
    )


def segment_effects(feed: DataFrame, control: int, treatment: int) -> DataFrame:
    """Test user CTR within each OS, gender and age segment. A user in several segments is a unit in each."""
    units = aggregate_by_slice(
        filter_arms(filter_assigned_events(feed), (control, treatment)),
        UNIT_KEY,
        *action_counts(),
    )
    viewers = units.where(col("views") > 0).withColumn("ctr", ctr())
    return welch_ttest(
        compare_arms(viewers, [(control, treatment)]), "ctr", by=SLICE_COLUMNS
    )


def cumulative_test(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Test linearized likes as of each ``date`` of an experiment, with no correction for sequential testing.

    On each active day, a unit retracts its previous totals from the sums and adds its new ones.
    A running total of those deltas gives every day's sums without duplicating the units for each day.
    """
    unit_days = count_actions(
        experiment_events(feed, experiments), [*EXPERIMENT_KEY, *UNIT_KEY, "date"]
    )
    daily_deltas = (
        _signed_totals(unit_days)
        .groupBy("experiment_id", "date")
        .agg(*_side_sums("likes", "views", col("sign")))
    )
    dates = explode(date_sequence(col("first_date"), col("last_date"))).alias("date")
    cumulative_window = Window.partitionBy("experiment_id").orderBy("date")
    cumulative_sums = (
        experiments.select("experiment_id", dates)
        .join(daily_deltas, ["experiment_id", "date"], "left")
        .withColumns(
            {
                f"{side}_sums": merge_sums(col(f"{side}_sums"), cumulative_window)
                for side in SIDES
            }
        )
    )
    return with_welch(cumulative_sums.withColumns(_linearized())).select(
        "experiment_id", "date", *TEST_COLUMNS
    )


def _signed_totals(unit_days: DataFrame) -> DataFrame:
    """Emit each unit-day's running totals with ``sign`` 1, and its previous totals, if any, with ``sign`` -1."""
    unit_window = Window.partitionBy("experiment_id", *UNIT_KEY).orderBy("date")
    running_totals = unit_days.select(
        "*",
        F.sum("likes").over(unit_window).alias("likes_so_far"),
        F.sum("views").over(unit_window).alias("views_so_far"),
        count("*").over(unit_window).alias("days_so_far"),
    )
    likes = col("likes_so_far")
    views = col("views_so_far")
    is_returning = col("days_so_far") > 1
    changes = {
        "enter": {"sign": lit(1), "likes": likes, "views": views},
        "withdraw": {
            "sign": when(is_returning, -1),
            "likes": likes - col("likes"),
            "views": views - col("views"),
        },
    }
    return running_totals.select(
        *EXPERIMENT_KEY, "exp_group", "date", explode_cases("change", changes)
    )


def pre_period_adjusted_test(
    feed: DataFrame, experiments: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Test ``likes - theta * pre-period likes``, which has lower variance than likes (CUPED; Deng et al., 2013).

    Pre-period likes are counted over the ``days`` before the experiment, in any arm. ``theta`` is the slope of
    likes regressed on pre-period likes, pooled over control and treatment.
    """
    pre_period_likes = (
        join_periods(
            filter_attributed(feed).where(is_like()),
            pre_experiment_periods(experiments, days),
        )
        .groupBy("experiment_id", "user_id")
        .agg(count("*").alias("earlier"))
    )
    sums = (
        experiment_units(feed, experiments)
        .join(pre_period_likes, ["experiment_id", "user_id"], "left")
        .fillna(0, ["earlier"])
        .groupBy("experiment_id")
        .agg(
            pair_sums("likes", "earlier", lit(1)).alias("pooled"),
            *_side_sums("likes", "earlier"),
        )
    )
    theta = coalesce(regression_slope(col("pooled")), lit(0.0))
    adjusted = (
        _left_join_results(experiments, sums)
        .withColumn("theta", theta)
        .withColumns(_residuals(col("theta")))
    )
    return with_welch(adjusted).select("experiment_id", "theta", *TEST_COLUMNS)


def trimmed_linearized_test(
    feed: DataFrame, experiments: DataFrame, keep_percent: int = 99
) -> DataFrame:
    """Test linearized likes, excluding units above ``views_limit``, an exact percentile of views.

    The limit is computed from sums grouped by view count. The distinct view counts add up to at most the number
    of events, so even a trillion events produce fewer than 1.5 million such rows per experiment.
    """
    sums_by_views = (
        experiment_units(feed, experiments)
        .groupBy("experiment_id", "views")
        .agg(count("*").alias("users"), *_side_sums("likes", "views"))
    )
    experiment_window = Window.partitionBy("experiment_id")
    users_below = F.sum("users").over(experiment_window.orderBy("views")) - col("users")
    is_within_limit = col("kept")
    sums = (
        sums_by_views.withColumn(
            "kept",
            100 * users_below < keep_percent * F.sum("users").over(experiment_window),
        )
        .groupBy("experiment_id")
        .agg(
            F.max(when(is_within_limit, col("views"))).alias("views_limit"),
            total(when(~is_within_limit, col("users"))).alias("users_removed"),
            *(
                merge_sums(when(is_within_limit, col(f"{side}_sums"))).alias(
                    f"{side}_sums"
                )
                for side in SIDES
            ),
        )
    )
    trimmed = (
        _left_join_results(experiments, sums)
        .fillna(0, ["users_removed"])
        .withColumns(_linearized())
    )
    return with_welch(trimmed).select(
        "experiment_id", "views_limit", "users_removed", *TEST_COLUMNS
    )


def ctr_rank_test(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR, using the normal approximation with a tie correction.

    ``superiority`` is the probability that a treated user's CTR exceeds a control user's, counting ties as half.
    """
    viewers = experiment_units(feed, experiments).where(col("views") > 0)
    ctr_counts = checkpoint(
        viewers.groupBy("experiment_id", "ctr").agg(
            *(count_if(is_on_side(s)).alias(s) for s in SIDES)
        )
    )
    control, treatment = map(col, SIDES)
    # For n values in tie groups of size t, the variance is proportional to n^3 - sum(t^3). Decimals keep this exact.
    tie_size = (control + treatment).cast("decimal(12, 0)")
    sums = (
        with_preceding_weight(
            ctr_counts, ["experiment_id"], value_block("ctr"), "ctr", weight=control
        )
        .groupBy("experiment_id")
        .agg(
            *(total(side).alias(f"users_{side}") for side in SIDES),
            F.sum(treatment * (col("preceding") + control / 2)).alias("wins"),
            (
                F.sum(tie_size) * F.sum(tie_size) * F.sum(tie_size)
                - F.sum(tie_size * tie_size * tie_size)
            )
            .cast("double")
            .alias("untied"),
        )
    )
    num_users = (col("users_control") + col("users_treatment")).cast("double")
    num_pairs = col("users_control").cast("double") * col("users_treatment")
    variance = safe_divide(num_pairs * col("untied"), 12 * num_users * (num_users - 1))
    return (
        _left_join_results(experiments, sums)
        .fillna(0, ["users_control", "users_treatment"])
        .select(
            "experiment_id",
            "users_control",
            "users_treatment",
            when(num_pairs > 0, col("wins")).alias("u"),
            safe_divide("wins", num_pairs).alias("superiority"),
            safe_divide(col("wins") - num_pairs / 2, sqrt(variance)).alias("z"),
        )
        .withColumn("p_value", normal_p_value(col("z")))
    )


def sample_size_plan(
    units: DataFrame, lifts_percent: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Estimate from untreated units the ``users_per_arm`` needed to detect each relative lift in each metric."""
    summaries = units.select(
        *(summarize(col(metric)).alias(metric) for metric in FEED_METRICS)
    )
    effect = col("mean") * col("lift_percent") / 100
    return (
        summaries.unpivot([], list(FEED_METRICS), "metric", "summary")
        .select(
            "metric",
            explode(lit(list(lifts_percent))).alias("lift_percent"),
            "summary.*",
        )
        .withColumnRenamed("n", "users")
        .withColumn(
            "users_per_arm",
            2 * col("variance") * safe_divide(lit(MDE_MULTIPLIER), effect) ** 2,
        )
    )
