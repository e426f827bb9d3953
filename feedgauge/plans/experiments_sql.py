"""DuckDB SQL equivalents of the ``experiments`` queries."""

from feedgauge.plans.common_sql import (
    HAS_USER_AND_TIME,
    FEED_COUNTS,
    TEST_WEEK,
    PRE_PERIOD_WEEK,
    unpivot_non_null_dimensions,
    build_normal_p_value_expr,
    build_welch_query,
)

TEST_RESULT_COLUMNS = "users_control, users_treatment, difference, t, dof, p_value"


def units(date_filter: str, feed: str = "feed_actions", keys: str = "") -> str:
    return f"""
        SELECT {keys} exp_group, user_id, likes, views, ctr FROM (
            SELECT {keys} exp_group, user_id, {FEED_COUNTS} FROM {feed}
            WHERE {date_filter} AND exp_group IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)"""


def build_experiment_units_query(experiments: str = "experiments") -> str:
    """Build a query for per-user metrics in both arms of each experiment. An empty arm yields one null-user row."""
    return f"""
        WITH sides AS (
            SELECT experiment_id, first_date, last_date, unnest([true, false]) AS is_control,
                unnest([control_arm, treatment_arm]) AS exp_group
            FROM {experiments}
        ), found AS (
            SELECT sides.*, user_id, {FEED_COUNTS} FROM sides JOIN feed_actions USING (exp_group)
            WHERE time::DATE BETWEEN first_date AND last_date AND user_id IS NOT NULL GROUP BY ALL
        )
        SELECT * FROM sides NATURAL LEFT JOIN found"""


def linearized(units_query: str, keys: str) -> str:
    return f"""
        SELECT *, sum(if(is_control, likes, 0)) OVER w / nullif(sum(if(is_control, views, 0)) OVER w, 0) AS control_ctr,
            likes - views * control_ctr AS linearized_likes
        FROM ({units_query}) WINDOW w AS (PARTITION BY {keys})"""


def unpivot_metrics(source_query: str, *metrics: str) -> str:
    """Build a subquery that unpivots the given columns into ``metric`` and ``value``."""
    return f"(SELECT *, unnest({list(metrics)}) AS metric, unnest([{', '.join(metrics)}]) AS value FROM ({source_query}))"


USER_EXPERIMENT_METRICS_SQL = (
    f"SELECT * FROM ({units(TEST_WEEK)}) WHERE exp_group IN (0, 1, 2, 3)"
)

PAIR_ARMS = """
    (VALUES (1, 2, true, 1), (1, 2, false, 2), (0, 3, true, 0), (0, 3, false, 3))
        pairs(control_arm, treatment_arm, is_control, exp_group)"""

PAIR_UNITS = linearized(
    f"SELECT * FROM {PAIR_ARMS} LEFT JOIN ({units(TEST_WEEK)}) USING (exp_group)",
    "control_arm",
)
PAIR_VALUES = unpivot_metrics(PAIR_UNITS, "ctr", "linearized_likes")
EXPERIMENT_UNITS = linearized(build_experiment_units_query(), "experiment_id")

POOLED_CTR_BY_ARM_SQL = f"""
    SELECT exp_group, count(*) AS users, sum(u.views)::BIGINT AS views, sum(u.likes)::BIGINT AS likes,
        min(pooled) AS pooled_ctr, avg(ctr) AS mean_user_ctr,
        sqrt(sum((u.likes - u.views * pooled) ** 2) * users / nullif(users - 1, 0)) / sum(u.views) AS standard_error
    FROM (SELECT *, sum(likes) OVER w / nullif(sum(views) OVER w, 0) AS pooled
        FROM ({units(TEST_WEEK)}) WINDOW w AS (PARTITION BY exp_group)) u
    GROUP BY exp_group"""

WELCH_ARM_PAIRS_SQL = f"""
    WITH viewers AS (SELECT * FROM ({units(TEST_WEEK)}) WHERE views > 0),
    arms AS (SELECT DISTINCT exp_group AS arm FROM viewers),
    paired AS (
        SELECT a.arm AS control_arm, b.arm AS treatment_arm, exp_group = a.arm AS is_control, ctr AS value
        FROM arms a JOIN arms b ON a.arm < b.arm JOIN viewers ON exp_group IN (a.arm, b.arm)
    ), scaled AS (
        SELECT *, p_value * (count(p_value) OVER () + 1 - row_number() OVER (ORDER BY p_value NULLS LAST)) AS step
        FROM {build_welch_query("paired", "control_arm, treatment_arm")}
    )
    SELECT control_arm, treatment_arm, users_control, users_treatment, mean_control, mean_treatment, t, dof, p_value,
        if(p_value IS NULL, NULL, least(max(step) OVER (ORDER BY p_value NULLS LAST), 1)) AS p_adjusted
    FROM scaled"""

LINEARIZED_TEST_SQL = f"""
    SELECT control_arm, treatment_arm, metric, control_ctr, {TEST_RESULT_COLUMNS}
    FROM {build_welch_query(PAIR_VALUES, "control_arm, treatment_arm, metric, control_ctr")}"""

METRIC_HISTOGRAM_SQL = f"""
    WITH defined AS (SELECT * FROM {PAIR_VALUES} WHERE value IS NOT NULL),
    layouts AS (
        SELECT control_arm, treatment_arm, metric, min(value) AS low, max(value) - low AS width, count(*) AS n,
            quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
            greatest(log2(n) + 1, if(iqr < 1e-12, 0, width * cbrt(n) / (2 * iqr))) AS wanted,
            if(width < 1e-12, 1, ceil(least(wanted, 1000) - 1e-11))::INTEGER AS bins
        FROM defined GROUP BY control_arm, treatment_arm, metric
    ), edges AS (
        SELECT *, low + width * (bin - 1) / bins AS bin_low, low + width * bin / bins AS bin_high,
            unnest([control_arm, treatment_arm]) AS exp_group
        FROM (SELECT *, unnest(generate_series(1, bins))::INTEGER AS bin FROM layouts)
    )
    SELECT e.control_arm, e.metric, e.exp_group, bin, bin_low, bin_high,
        count(*) FILTER (value + 1e-9 >= bin_low AND (value + 1e-9 < bin_high OR bin = bins)) AS users
    FROM edges e LEFT JOIN defined USING (control_arm, metric, exp_group) GROUP BY ALL"""

SEGMENT_VALUES = f"""(
    SELECT *, exp_group = 1 AS is_control, ctr AS value
    FROM ({units(TEST_WEEK, unpivot_non_null_dimensions("feed_actions"), "dimension, dimension_value,")})
    WHERE exp_group IN (1, 2) AND views > 0)"""

SEGMENT_EFFECTS_SQL = f"""
    SELECT dimension, dimension_value, {TEST_RESULT_COLUMNS} FROM {build_welch_query(SEGMENT_VALUES, "dimension, dimension_value")}"""

SAMPLE_SIZE_PLAN_SQL = f"""
    WITH summaries AS (
        SELECT metric, count(value) AS users, avg(value) AS mean, var_samp(value) AS variance
        FROM unnest(['views', 'likes', 'ctr']) listed(metric)
        LEFT JOIN {unpivot_metrics(units(PRE_PERIOD_WEEK), "views", "likes", "ctr")} USING (metric) GROUP BY ALL
    )
    SELECT metric, lift_percent, users, mean, variance,
        2 * variance * (2.801585 / nullif(mean * lift_percent / 100, 0)) ** 2 AS users_per_arm
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS lift_percent FROM summaries)"""

LINEARIZED_LIKES_SQL = f"""
    SELECT experiment_id, exp_group, user_id, likes, views, control_ctr, linearized_likes
    FROM ({EXPERIMENT_UNITS}) WHERE user_id IS NOT NULL GROUP BY ALL"""

EXPERIMENT_SCORECARD_SQL = f"""
    SELECT experiment_id, metric, {TEST_RESULT_COLUMNS}
    FROM {build_welch_query(unpivot_metrics(EXPERIMENT_UNITS, "views", "likes", "ctr", "linearized_likes"), "experiment_id, metric")}"""

MESSAGING_UNITS = f"""
    SELECT experiment_id, is_control, u.user_id,
        if(u.user_id IS NULL, NULL, count(m.user_id)) AS messages_sent,
        if(u.user_id IS NULL, NULL, count(DISTINCT receiver_id)) AS users_sent
    FROM ({build_experiment_units_query()}) u
    LEFT JOIN message_actions m ON m.user_id = u.user_id AND time::DATE BETWEEN first_date AND last_date
    GROUP BY experiment_id, is_control, u.user_id"""

MESSAGING_GUARDRAIL_TEST_SQL = f"""
    SELECT experiment_id, metric, {TEST_RESULT_COLUMNS}
    FROM {build_welch_query(unpivot_metrics(MESSAGING_UNITS, "messages_sent", "users_sent"), "experiment_id, metric")}"""

CUMULATIVE_EXPERIMENT_WINDOWS = """(
    SELECT * REPLACE (unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS last_date)
    FROM experiments)"""

CUMULATIVE_VALUES = unpivot_metrics(
    linearized(
        build_experiment_units_query(CUMULATIVE_EXPERIMENT_WINDOWS),
        "experiment_id, last_date",
    ),
    "linearized_likes",
)

CUMULATIVE_TEST_SQL = f"""
    SELECT experiment_id, last_date AS date, {TEST_RESULT_COLUMNS} FROM {build_welch_query(CUMULATIVE_VALUES, "experiment_id, last_date")}"""

PRE_PERIOD_ADJUSTED_TEST_SQL = f"""
    WITH covariates AS (
        SELECT *, (SELECT count(*) FROM feed_actions f WHERE f.user_id = u.user_id AND action = 'like'
            AND time::DATE BETWEEN first_date - 7 AND first_date - 1) AS earlier
        FROM ({build_experiment_units_query()}) u
    ), slopes AS (
        SELECT experiment_id, coalesce(nullif(regr_slope(likes, earlier), 'NaN'), 0) AS theta
        FROM covariates GROUP BY ALL
    ), adjusted AS (SELECT *, likes - theta * earlier AS value FROM covariates JOIN slopes USING (experiment_id))
    SELECT experiment_id, theta, {TEST_RESULT_COLUMNS} FROM {build_welch_query("adjusted", "experiment_id, theta")}"""

TRIMMED_VALUES = unpivot_metrics(
    linearized("SELECT * FROM trimmed", "experiment_id"), "linearized_likes"
)

TRIMMED_LINEARIZED_TEST_SQL = f"""
    WITH compared AS ({build_experiment_units_query()}),
    limits AS (
        SELECT experiment_id, list(views ORDER BY views NULLS LAST)[(99 * count(views) + 99) // 100] AS views_limit
        FROM compared GROUP BY experiment_id
    ), trimmed AS (
        SELECT * REPLACE (if(views > views_limit, NULL, likes) AS likes, if(views > views_limit, NULL, views) AS views),
            count(*) FILTER (compared.views > views_limit) OVER (PARTITION BY experiment_id) AS users_removed
        FROM compared JOIN limits USING (experiment_id)
    )
    SELECT experiment_id, views_limit, users_removed, {TEST_RESULT_COLUMNS}
    FROM {build_welch_query(TRIMMED_VALUES, "experiment_id, views_limit, users_removed")}"""

CTR_RANK_TEST_SQL = f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY experiment_id, ctr) AS tied,
            rank() OVER (PARTITION BY experiment_id ORDER BY ctr) + (tied - 1) / 2 AS midrank
        FROM ({build_experiment_units_query()}) WHERE views > 0
    ), sums AS (
        SELECT experiment_id, count(*) FILTER (is_control) AS users_control,
            count(*) FILTER (NOT is_control) AS users_treatment,
            users_control + users_treatment AS n, nullif(users_control * users_treatment, 0) AS pairs,
            sum(midrank) FILTER (NOT is_control) - users_treatment * (users_treatment + 1) / 2 + 0 * pairs AS u,
            pairs / 12 * (n + 1 - sum(tied * tied - 1) / (n * (n - 1))) AS variance
        FROM experiments LEFT JOIN ranked USING (experiment_id) GROUP BY experiment_id
    )
    SELECT *, {build_normal_p_value_expr("z * z")} AS p_value
    FROM (SELECT experiment_id, users_control, users_treatment, u, u / pairs AS superiority,
        (u - pairs / 2) / sqrt(nullif(variance, 0)) AS z FROM sums)"""

SPLIT_BALANCE_CHECK_SQL = f"""
    WITH sizes AS (
        SELECT experiment_id, count(user_id) FILTER (is_control) AS users_control,
            count(user_id) FILTER (NOT is_control) AS users_treatment,
            count(user_id) - count(DISTINCT user_id) AS users_in_both,
            (users_control - users_treatment) ** 2 / nullif(users_control + users_treatment, 0) AS chi_square
        FROM ({build_experiment_units_query()}) GROUP BY experiment_id
    )
    SELECT *, coalesce(p_value <= 0.05, false) AS mismatch
    FROM (SELECT *, {build_normal_p_value_expr("chi_square")} AS p_value FROM sizes)"""

FORMATTED_STATS = ", ".join(
    f"coalesce(printf('%.4f', round({column}, 4) + 0.0), 'n/a')"
    for column in (
        "p_split",
        "p_before",
        "effect",
        "p_effect",
        "guardrail",
        "p_guardrail",
    )
)

ROLLOUT_DECISIONS_SQL = f"""
    WITH feed_actions AS (SELECT * FROM main.feed_actions WHERE time < '2022-11-15'),
    message_actions AS (SELECT * FROM main.message_actions WHERE time < '2022-11-15'),
    week_before AS (
        WITH experiments AS (
            SELECT * REPLACE (first_date - 7 AS first_date, first_date - 1 AS last_date) FROM main.experiments)
        SELECT experiment_id, p_value AS p_before FROM ({EXPERIMENT_SCORECARD_SQL}) WHERE metric = 'ctr'
    ), decided AS (
        SELECT experiment_id, sizes.p_value AS p_split, p_before, liking.difference AS effect,
            liking.p_value AS p_effect, sending.difference AS guardrail, sending.p_value AS p_guardrail,
            CASE WHEN last_date >= '2022-11-15' THEN 'unfinished' WHEN p_effect IS NULL THEN 'no_data'
                WHEN p_split <= 0.05 OR p_before <= 0.05 THEN 'suspect_split'
                WHEN p_effect <= 0.05 AND effect < 0 OR p_guardrail <= 0.05 AND guardrail < 0 THEN 'reject'
                WHEN p_effect <= 0.05 AND effect > 0 THEN 'roll_out' ELSE 'inconclusive' END AS decision
        FROM experiments JOIN ({SPLIT_BALANCE_CHECK_SQL}) sizes USING (experiment_id)
        JOIN week_before USING (experiment_id)
        JOIN ({EXPERIMENT_SCORECARD_SQL}) liking USING (experiment_id)
        JOIN ({MESSAGING_GUARDRAIL_TEST_SQL}) sending USING (experiment_id)
        WHERE liking.metric = 'linearized_likes' AND sending.metric = 'messages_sent'
    )
    SELECT *, if(decision = 'unfinished', NULL, printf(concat_ws(chr(10), 'Experiment %d: %s',
        'Split: p = %s for the arm sizes, p = %s for the CTR of the week before',
        'Linearized likes: %s, p = %s', 'Messages sent: %s, p = %s'),
        experiment_id, decision, {FORMATTED_STATS})) AS message
    FROM decided"""

ARM_CROSSOVERS_SQL = f"""
    SELECT time::DATE AS date, from_arm, exp_group AS to_arm, count(*) AS switches, count(DISTINCT user_id) AS users
    FROM (SELECT *, lag(exp_group) OVER (PARTITION BY user_id ORDER BY time, exp_group) AS from_arm
        FROM feed_actions WHERE {HAS_USER_AND_TIME} AND exp_group IS NOT NULL)
    WHERE from_arm <> exp_group GROUP BY ALL"""
