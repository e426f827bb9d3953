"""Root cause analysis: attribute the change between an alert's bucket and its baseline to audience segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    rint,
    row_number,
    sqrt,
    struct,
    when,
)

from feedgauge.cluster import Spill, broadcast_if_small, checkpoint
from feedgauge.functions.labels import PROFILE_COLUMNS, dimension_value, explode_cases
from feedgauge.functions.measures import TOLERANCE, safe_divide, total, totals
from feedgauge.operators.activity import PROFILE_SUBSETS
from feedgauge.operators.buckets import join_bucket_metrics, unpivot_metrics
from feedgauge.operators.detectors import (
    DEFAULT_DETECTOR_CONFIG,
    DetectorConfig,
    evaluate_detectors,
    filter_alerts,
)
from feedgauge.operators.events import (
    ACTIVITY_MEASURES,
    ROW_COUNTS,
    activity_rows,
    with_time_bucket,
    in_both_logs,
    aggregate_by_slice,
)

ALERT_KEY = ("metric", "ts")
SHARE_COLUMNS = ("explained_share", "usual_share")
CONTRIBUTION_COLUMNS = ("contribution", *SHARE_COLUMNS)
STANDARD_ERRORS = 2

# Round contributions to twelve decimal places so that floating-point summation order cannot break ties.
ROUNDING_SCALE = 1e12


def alert_drilldown(
    feed: DataFrame,
    messages: DataFrame,
    top_n: int = 3,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
) -> DataFrame:
    """Return the ``top_n`` values per dimension by absolute change for each alert on views, likes or messages.

    These metrics are additive, so a single scan into counts per bucket and profile also yields the alerts.
    """
    count_exprs = totals(ROW_COUNTS)
    profile_counts = checkpoint(
        with_time_bucket(activity_rows(feed, messages))
        .groupBy("ts", *PROFILE_COLUMNS)
        .agg(*count_exprs)
    )
    bucket_totals = (
        profile_counts.groupBy("ts")
        .agg(*count_exprs)
        .where(in_both_logs())
        .drop("feed_rows")
    )
    alerts = filter_alerts(
        evaluate_detectors(unpivot_metrics(bucket_totals, ACTIVITY_MEASURES), config)
    ).select(*ALERT_KEY, "baseline_ts")
    amounts = (
        profile_counts.withColumnRenamed("ts", "bucket")
        .unpivot(
            ["bucket", *PROFILE_COLUMNS], list(ACTIVITY_MEASURES), "metric", "amount"
        )
        .join(_compared_buckets(alerts), ["metric", "bucket"])
    )
    side_totals = (
        total(when(col("side") == side, col("amount"))).alias(side)
        for side in ("value", "baseline")
    )
    rank_window = Window.partitionBy(*ALERT_KEY, "dimension").orderBy(
        F.abs("change").desc(), "dimension_value"
    )
    return (
        aggregate_by_slice(amounts, ALERT_KEY, *side_totals)
        .withColumn("change", col("value") - col("baseline"))
        .where(col("change") != 0)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            *ALERT_KEY,
            "dimension",
            "place",
            "dimension_value",
            "value",
            "baseline",
            "change",
        )
    )


def alert_root_causes(
    feed: DataFrame,
    messages: DataFrame,
    min_coverage: float = 0.8,
    min_excess: float = 0.2,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
) -> DataFrame:
    """Find the smallest set of accounts and profile combinations that explains each alert.

    The change from the baseline is broken down by each grouping (``cut``): by account, by a subset of profile
    columns, or by outlier account with all other users grouped by those columns. Within a cut, the largest
    contributors are selected until they cover ``min_coverage`` of the change. They explain the alert only if their
    share of the change exceeds their share of baseline traffic by ``min_excess``, so size alone is not enough.
    The set with the fewest contributors is chosen, with ties going to the lowest traffic share.

    Return one row per ``cause``, with its ``contribution``, its share of the change (``explained_share``) and its
    share of baseline traffic (``usual_share``). An alert that no set explains gets one row in cut ``all``. Its cause
    is ``everyone`` if the change is evenly distributed, or ``unexplained`` if a segment changed disproportionately
    but does not account for enough of the change.
    """
    bucket_metrics = checkpoint(join_bucket_metrics(feed, messages))
    bucket_views = bucket_metrics.select(
        col("ts").alias("bucket"), col("views").alias("bucket_views")
    )
    alert_buckets = checkpoint(
        _compared_buckets(
            filter_alerts(evaluate_detectors(unpivot_metrics(bucket_metrics), config))
        ).join(bucket_views, "bucket")
    )
    contributions = Spill(
        _contributions(
            feed, messages, broadcast_if_small(alert_buckets, alert_buckets.count())
        )
    ).rows
    accounts = Spill(_candidate_accounts(contributions, alert_buckets.count()))
    outlier_accounts = accounts.rows.where(_excess_share() > min_excess - TOLERANCE)
    contributors = Spill(
        accounts.rows.select(
            *ALERT_KEY,
            lit("account").alias("cut"),
            _cause_label("user_id").alias("cause"),
            *CONTRIBUTION_COLUMNS,
        )
        .unionByName(
            _profile_contributions(contributions, outlier_accounts, accounts.count)
        )
        .withColumn("tier", struct(*SHARE_COLUMNS))
    ).rows
    selected_tiers = Spill(
        _select_minimal_explanations(contributors, min_coverage, min_excess)
    )
    rank_in_tier = row_number().over(
        Window.partitionBy(*ALERT_KEY, "tier").orderBy("cause")
    )
    return (
        contributors.join(
            broadcast_if_small(selected_tiers.rows, selected_tiers.count),
            ["tier", *ALERT_KEY, "cut"],
        )
        .withColumn("place", col("before") + rank_in_tier)
        .where(col("place") <= col("needed"))
        .withColumn(
            "cause", when(col("is_unexplained"), "unexplained").otherwise(col("cause"))
        )
        .select(*ALERT_KEY, "cut", "place", "cause", *CONTRIBUTION_COLUMNS)
    )


def _excess_share() -> Column:
    return col("explained_share") - col("usual_share")


def _select_minimal_explanations(
    contributors: DataFrame, min_coverage: float, min_excess: float
) -> DataFrame:
    """Select the tiers of each alert's best cut, with the contributor count ``before`` each and the total ``needed``.

    A tier groups contributors with identical shares. Ranking tiers avoids ranking a bucket's individual accounts.
    """
    explained_share, usual_share, tier_size, cut = map(
        col, (*SHARE_COLUMNS, "size", "cut")
    )
    alert_window = Window.partitionBy(*ALERT_KEY)
    cut_window = Window.partitionBy(*ALERT_KEY, cut)

    def sum_preceding(amount: Column) -> Column:
        return (
            F.sum(amount).over(cut_window.orderBy(explained_share.desc(), usual_share))
            - amount
        )

    needed_from_tier = ceil(
        safe_divide(
            min_coverage - TOLERANCE - col("explained_before"),
            when(explained_share > 0, explained_share),
        )
    )
    coverage = col("explained_before") + needed_from_tier * explained_share
    traffic_share = col("usual_before") + needed_from_tier * usual_share
    explains_alert = needed_from_tier.between(1, tier_size) & (
        least(coverage, lit(1.0)) - traffic_share > min_excess - TOLERANCE
    )
    total_needed = (
        when(cut == "all", 1)
        .otherwise(col("before") + needed_from_tier)
        .alias("needed")
    )
    candidate = when(
        explains_alert | (cut == "all"),
        struct(cut == "all", total_needed, F.round(traffic_share, 9), cut),
    )
    return (
        contributors.groupBy(*ALERT_KEY, cut, "tier", *SHARE_COLUMNS)
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "before": sum_preceding(tier_size),
                "explained_before": sum_preceding(explained_share * tier_size),
                "usual_before": sum_preceding(usual_share * tier_size),
                "is_uneven": F.sum(_excess_share() * tier_size).over(cut_window)
                > min_excess - TOLERANCE,
            }
        )
        .withColumns(
            {
                "best": F.min(candidate).over(alert_window),
                "is_uneven": bool_or("is_uneven").over(alert_window),
            }
        )
        .where((cut == col("best.cut")) & (col("before") < col("best.needed")))
        .withColumn("is_unexplained", (cut == "all") & col("is_uneven"))
        .select(*ALERT_KEY, cut, "tier", "before", "best.needed", "is_unexplained")
    )


def _compared_buckets(alerts: DataFrame) -> DataFrame:
    """Explode each alert into its own ``bucket`` (side ``value``) and its baseline bucket (side ``baseline``)."""
    sides = {"value": {"bucket": col("ts")}, "baseline": {"bucket": col("baseline_ts")}}
    return alerts.select("*", explode_cases("side", sides))


def _contributions(
    feed: DataFrame, messages: DataFrame, alert_buckets: DataFrame
) -> DataFrame:
    """Compute contributions per alert, user and profile. An alert's contributions sum to its total change.

    For distinct counts, a user with multiple profiles in a bucket is split evenly between them.
    CTR is linearized: a contribution is the likes in excess of the baseline prediction, divided by bucket views.
    """

    def get_user_weight(count_col: str) -> Column:
        is_active = (col("user_id").isNotNull() & (col(count_col) > 0)).cast("int")
        return safe_divide(
            is_active, F.sum(is_active).over(Window.partitionBy("user_id", "bucket"))
        )

    metric = col("metric")
    baseline = col("baseline")
    is_baseline = col("side") == "baseline"
    amount = when(
        metric == "ctr",
        safe_divide(col("likes") - baseline * col("views"), "bucket_views"),
    )
    for name in ("feed_users", "message_users", *ACTIVITY_MEASURES):
        amount = amount.when(metric == name, col(name))
    traffic_share = when(
        metric == "ctr", safe_divide("views", "bucket_views")
    ).otherwise(safe_divide(amount, baseline))
    return (
        with_time_bucket(activity_rows(feed, messages))
        .withColumnRenamed("ts", "bucket")
        .join(alert_buckets, "bucket", "left_semi")
        .groupBy("bucket", "user_id", *PROFILE_COLUMNS)
        .agg(*totals(ROW_COUNTS))
        .withColumns(
            {
                "feed_users": get_user_weight("feed_rows"),
                "message_users": get_user_weight("messages"),
            }
        )
        .join(alert_buckets, "bucket")
        .withColumn("contribution", when(is_baseline, -amount).otherwise(amount))
        .withColumn(
            "explained_share", safe_divide("contribution", col("value") - baseline)
        )
        .withColumn("usual_share", coalesce(when(is_baseline, traffic_share), lit(0.0)))
        .groupBy(*ALERT_KEY, "user_id", *PROFILE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in CONTRIBUTION_COLUMNS))
    )


def _cause_label(*columns: str) -> Column:
    """Build a label such as ``os=iOS, age=25``."""
    pairs = (
        concat_ws("=", lit(name), coalesce(dimension_value(name), lit("unknown")))
        for name in columns
    )
    return concat_ws(", ", *pairs) if columns else lit("everyone")


def _rounded_sums(*names: str) -> list[Column]:
    return [
        (rint(F.sum(name) * ROUNDING_SCALE) / ROUNDING_SCALE).alias(name)
        for name in names
    ]


def _candidate_accounts(contributions: DataFrame, max_alerts: int) -> DataFrame:
    """Return ``CONTRIBUTION_COLUMNS`` for candidate accounts. ``max_alerts`` is an upper bound for broadcast sizing.

    Active accounts turn over between any two buckets, and enough newly active ones could explain any increase.
    An account is therefore a candidate only if its change is larger than every account's change in the opposite
    direction, and its share of the change exceeds its share of baseline traffic.
    """
    accounts = contributions.groupBy(*ALERT_KEY, "user_id").agg(
        *_rounded_sums(*CONTRIBUTION_COLUMNS)
    )
    turnover = accounts.groupBy(*ALERT_KEY).agg(
        greatest(-F.min("explained_share"), lit(0.0)).alias("turnover")
    )
    with_turnover = accounts.join(
        broadcast_if_small(turnover, max_alerts), list(ALERT_KEY)
    )
    return with_turnover.where(
        col("explained_share") > greatest("turnover", "usual_share")
    ).drop("turnover")


def _profile_contributions(
    contributions: DataFrame, outlier_accounts: DataFrame, at_most: int
) -> DataFrame:
    """Aggregate ``CONTRIBUTION_COLUMNS`` per alert, ``cut`` and ``cause``, for all but the account-only cut.

    Some profiles always change more than others by chance. A profile is kept only if its share of the change exceeds
    its baseline share by more than the variance between its users explains. In cuts that include outlier accounts,
    it is compared with its expected share of the residual change, using the scale factor ``rest``.
    """
    account, cut, cause, residual_ratio, explained_share, usual_share = map(
        col, ("account", "cut", "cause", "rest", *SHARE_COLUMNS)
    )
    variance_terms = {
        "ee": explained_share * explained_share,
        "eu": explained_share * usual_share,
        "uu": usual_share * usual_share,
    }
    account_labels = outlier_accounts.select(
        *ALERT_KEY,
        struct("user_id").alias("user"),
        _cause_label("user_id").alias("account"),
    )
    cells = (
        contributions.withColumns({"user": struct("user_id"), **variance_terms})
        .join(broadcast_if_small(account_labels, at_most), [*ALERT_KEY, "user"], "left")
        .groupBy(*ALERT_KEY, account, *PROFILE_COLUMNS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*CONTRIBUTION_COLUMNS, *variance_terms)
            )
        )
    )
    map_entries = (
        entry
        for name, columns in PROFILE_SUBSETS.items()
        for entry in (lit(name), _cause_label(*columns))
    )
    profile_cuts = cells.select(
        "*", explode(create_map(*map_entries)).alias("cut", "cause")
    )
    residuals = outlier_accounts.groupBy(*ALERT_KEY).agg(
        safe_divide(1 - F.sum(explained_share), 1 - F.sum(usual_share)).alias("rest")
    )
    mixed_cuts = profile_cuts.where(cut != "all").join(
        broadcast_if_small(residuals.where(residual_ratio > 0), at_most),
        list(ALERT_KEY),
    )
    variance = greatest(
        col("ee")
        - 2 * residual_ratio * col("eu")
        + residual_ratio * residual_ratio * col("uu"),
        lit(TOLERANCE),
    )
    return (
        profile_cuts.withColumns({"account": lit(None), "rest": lit(1.0)})
        .unionByName(
            mixed_cuts.withColumns(
                {"cut": concat(lit("account,"), cut), "cause": coalesce(account, cause)}
            )
        )
        .groupBy(*ALERT_KEY, cut, cause, account, residual_ratio)
        .agg(*_rounded_sums(*CONTRIBUTION_COLUMNS, *variance_terms))
        .where(
            (cut == "all")
            | account.isNotNull()
            | (
                explained_share - residual_ratio * usual_share
                > STANDARD_ERRORS * sqrt(variance)
            )
        )
        .select(*ALERT_KEY, cut, cause, *CONTRIBUTION_COLUMNS)
    )
