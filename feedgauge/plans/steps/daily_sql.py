"""DuckDB SQL equivalents of the queries in ``daily``."""

from feedgauge.plans import reports_sql as base
from feedgauge.plans.common_sql import FEED_COUNTS

DISTINCT_USERS_SQL = """
    SELECT time::DATE AS date, count(DISTINCT user_id) AS users
    FROM message_actions WHERE time IS NOT NULL GROUP BY ALL"""

RATIO_SQL = f"SELECT post_id, {FEED_COUNTS} FROM feed_actions GROUP BY ALL"
COUNT_ACTIONS_SQL = f"SELECT post_id, views, likes FROM ({RATIO_SQL})"

DAILY_FEED_TOTALS_SQL = f"SELECT date, views, likes FROM ({base.DAILY_FEED_KPIS_SQL})"
DAILY_MESSAGE_TOTALS_SQL = base.DAILY_MESSAGES
JOIN_DAILY_ACTIVITY_SQL = base.DAILY_ACTIVITY
FIRST_PRESENT_SQL = f"SELECT * FROM ({DAILY_FEED_TOTALS_SQL}) FULL JOIN ({base.DAILY_MESSAGES}) USING (date)"

ACTIVE_USER_DAYS_SQL = (
    f"SELECT user_id, date FROM ({base.USER_SERVICE_DAYS}) WHERE service = 'feed'"
)
SERVICE_LABEL_SQL = base.SEGMENTS

JOIN_SERVICE_PRESENCE_SQL = f"""
    SELECT user_id, date, app <> 'messages' AS in_feed, app <> 'feed' AS in_messages FROM ({base.SEGMENTS})"""

LATEST_DAY_SQL = f"{base.DAILY_FEED_KPIS_SQL} ORDER BY date DESC LIMIT 1"
TOP_AUDIENCE_ROWS_SQL = (
    f"{base.AUDIENCE_BY_SERVICE_SQL} ORDER BY date DESC, app DESC LIMIT 2"
)
SELECT_REPORT_DAY_SQL = f"{base.DAILY_ACTIVITY} WHERE date = (SELECT max(date) FROM ({base.USER_SERVICE_DAYS}))"

FORMAT_METRIC_SQL = f"""
    SELECT date, coalesce(ctr::VARCHAR::DECIMAL(30, 0)::VARCHAR, 'n/a') AS as_count,
        coalesce(ctr::VARCHAR::DECIMAL(30, 2)::VARCHAR, 'n/a') AS as_decimal,
        coalesce((ctr * 100)::VARCHAR::DECIMAL(30, 2) || '%', 'n/a') AS as_percent,
        {base.build_ctr_format_expr(3)} AS as_three_digits, {base.build_ctr_format_expr(4)} AS as_four_digits
    FROM ({base.DAILY_FEED_KPIS_SQL})"""

FEED_REPORT_SUMMARY_SQL = f"SELECT * EXCLUDE (recipient) FROM ({base.FEED_REPORT_SQL})"
APP_REPORT_SUMMARY_SQL = f"SELECT * EXCLUDE (recipient) FROM ({base.APP_REPORT_SQL})"

KPI_TREND_SERIES_SQL = f"{base.REPORT_CHART_SERIES_SQL} AND chart = 'feed'"
ACTIVITY_TREND_SERIES_SQL = f"{base.REPORT_CHART_SERIES_SQL} AND chart = 'activity'"
AUDIENCE_TREND_SERIES_SQL = (
    f"{base.REPORT_CHART_SERIES_SQL} AND chart IN ('single_service', 'both_services')"
)

WRITE_OUTBOX_SQL = f"""
    SELECT 'feed_report' AS kind, strftime(date + 1, '%Y%m%d') AS run, 'chat-default' AS recipient,
        {base.FEED_REPORT_TEXT} AS message, kind AS subject, (date + 1)::TIMESTAMP AS ts,
        sha256(concat_ws(chr(10), kind, subject, ts, recipient)) AS message_id
    FROM ({base.DAILY_FEED_KPIS_SQL})"""
