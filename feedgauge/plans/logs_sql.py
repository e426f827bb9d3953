"""DuckDB SQL equivalents of the ``logs`` queries. The export loads are tested against plain Python instead."""

from feedgauge.plans.common_sql import HAS_USER_AND_TIME, FEED_COUNTS

FEED_EVENT_COLUMNS = "user_id, time, action, os, gender, age, exp_group, post_id"
MESSAGE_EVENT_COLUMNS = "user_id, receiver_id, time, os, gender, age"


def build_quality_audit_query(
    log_name: str, table: str, event_columns: str, invalid_condition: str
) -> str:
    return f"""
        SELECT '{log_name}' AS log_name, received_at::DATE AS received_date, count(*) AS total_rows,
            count(*) FILTER (user_id IS NULL) AS null_user,
            count(*) FILTER (time IS NULL) AS null_time,
            count(*) FILTER (os IS NULL OR gender IS NULL OR age IS NULL) AS null_profile,
            count(*) FILTER ({invalid_condition}) AS invalid,
            count(*) FILTER (length(os) > 10) AS long_os,
            count(*) FILTER (delivery > 1) AS repeated,
            count(*) FILTER (received_at > time + INTERVAL 15 MINUTES) AS late,
            count(*) FILTER (received_at < time) AS early
        FROM (SELECT *, row_number() OVER (PARTITION BY {event_columns} ORDER BY received_at) AS delivery FROM {table})
        GROUP BY ALL"""


LOG_QUALITY_AUDIT_SQL = f"""
    {build_quality_audit_query("feed", "feed_actions", FEED_EVENT_COLUMNS, "action IS NULL OR action NOT IN ('view', 'like')")}
    UNION ALL {build_quality_audit_query("messages", "message_actions", MESSAGE_EVENT_COLUMNS, "receiver_id IS NULL")}"""

LOGS_BY_DAY_SQL = """
    SELECT 'feed' AS log_name, time::DATE AS log_date, count(*) AS rows FROM feed_actions GROUP BY ALL
    UNION ALL SELECT 'messages', time::DATE, count(*) FROM message_actions GROUP BY ALL"""

FEED_LOG_COMPACTION_SQL = f"""
    SELECT {FEED_EVENT_COLUMNS}, min(received_at) AS received_at, count(*) AS deliveries FROM feed_actions GROUP BY ALL"""

USER_TOTALS_MERGE_SQL = f"""
    SELECT exp_group, user_id, {FEED_COUNTS}, min(time) AS first_time, max(time) AS last_time
    FROM feed_actions WHERE {HAS_USER_AND_TIME} AND exp_group IS NOT NULL GROUP BY ALL"""
