"""DuckDB SQL fragments shared by several query definitions.

The SQL is kept as simple as possible and omits the optimizations that let the Spark plans scale.
"""

from __future__ import annotations

REPORT_WEEK = "time::DATE BETWEEN '2022-11-08' AND '2022-11-14'"
TEST_WEEK = "time::DATE BETWEEN '2022-11-02' AND '2022-11-08'"
PRE_PERIOD_WEEK = "time::DATE BETWEEN '2022-10-26' AND '2022-11-01'"
CLOSED_BUCKETS = "time >= '2022-11-14' AND time < '2022-11-15 20:00:00'"
HAS_USER_AND_TIME = "user_id IS NOT NULL AND time IS NOT NULL"

BUCKET = "time_bucket(INTERVAL 15 MINUTES, time)"
VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
FEED_COUNTS = f"{VIEWS} AS views, {LIKES} AS likes, {LIKES} / nullif({VIEWS}, 0) AS ctr"
GENDER = "CASE gender WHEN 0 THEN 'female' WHEN 1 THEN 'male' ELSE gender::VARCHAR END"


def where(table: str, condition: str) -> str:
    """Build a subquery that filters ``table`` by ``condition``."""
    return f"(SELECT * FROM {table} WHERE {condition})"


def unpivot_dimensions(table: str) -> str:
    """Build a subquery that unpivots OS, gender and age into ``dimension`` and ``dimension_value``."""
    return f"""(
        SELECT *, 'os' AS dimension, os AS dimension_value FROM {table}
        UNION ALL SELECT *, 'gender', {GENDER} FROM {table}
        UNION ALL SELECT *, 'age', age::VARCHAR FROM {table}
    )"""


def unpivot_non_null_dimensions(table: str) -> str:
    return where(unpivot_dimensions(table), "dimension_value IS NOT NULL")


def build_integral_expr(integrand: str, upper: str) -> str:
    """Build an expression that integrates ``integrand`` over ``x`` from 0 to ``upper`` by tanh-sinh quadrature."""
    return f"""list_sum(list_transform(range(-800, 801), lambda k:
        {upper} * pi() / 4 * cosh(k / 200) / cosh(pi() / 2 * sinh(k / 200)) ** 2 / 200
        * list_transform([{upper} / (1 + exp(pi() * sinh(k / 200)))], lambda x: {integrand})[1]))"""


STUDENT_P_VALUE = f"""2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi())
    * {build_integral_expr("sin(x) ** (dof - 1)", "atan2(sqrt(dof), abs(t))")}"""


def build_normal_p_value_expr(z_squared: str) -> str:
    """Build an expression for the two-sided normal p-value from a squared z-score, using Craig's formula."""
    return "2 / pi() * " + build_integral_expr(
        f"exp(-({z_squared}) / (2 * sin(x) ** 2))", "(pi() / 2)"
    )


def build_welch_query(table: str, keys: str) -> str:
    """Build a Welch's t-test subquery grouped by ``keys``. ``table`` has ``is_control`` and a nullable ``value``."""
    return f"""(
        WITH sides AS (
            SELECT {keys},
                count(value) FILTER (is_control) AS users_control,
                count(value) FILTER (NOT is_control) AS users_treatment,
                avg(value) FILTER (is_control) AS mean_control,
                avg(value) FILTER (NOT is_control) AS mean_treatment,
                var_samp(value) FILTER (is_control) / users_control AS a,
                var_samp(value) FILTER (NOT is_control) / users_treatment AS b
            FROM {table} GROUP BY {keys}
        ), statistics AS (
            SELECT *, mean_treatment - mean_control AS difference,
                CASE WHEN a + b > 1e-24 THEN difference / sqrt(a + b) END AS t,
                CASE WHEN a + b > 1e-24
                    THEN (a + b) ** 2 / (a * a / (users_control - 1) + b * b / (users_treatment - 1)) END AS dof
            FROM sides
        )
        SELECT *, {STUDENT_P_VALUE} AS p_value FROM statistics
    )"""
