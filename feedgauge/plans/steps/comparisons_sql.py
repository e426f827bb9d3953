"""DuckDB SQL equivalents of the queries in ``comparisons``."""

from feedgauge.plans import experiments_sql as base

LINEARIZE_SQL = (
    f"SELECT * EXCLUDE (is_control) FROM ({base.PAIR_UNITS}) WHERE user_id IS NOT NULL"
)

COMPARE_SENSITIVITY_SQL = base.LINEARIZED_TEST_SQL

WELCH_TTEST_SQL = f"""
    SELECT control_arm, treatment_arm, {base.TEST_RESULT_COLUMNS} FROM ({base.LINEARIZED_TEST_SQL})
    WHERE metric = 'ctr' AND control_arm IN (SELECT control_arm FROM ({LINEARIZE_SQL}))"""
