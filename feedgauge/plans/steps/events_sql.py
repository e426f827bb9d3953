"""DuckDB SQL equivalents of the queries in ``events``."""

from feedgauge.plans.common_sql import BUCKET, CLOSED_BUCKETS, REPORT_WEEK, TEST_WEEK

SCAN_FEED_ACTIONS_SQL = "SELECT * FROM feed_actions"
SCAN_MESSAGE_ACTIONS_SQL = "SELECT * FROM message_actions"
FILTER_PREVIOUS_DAY_SQL = "SELECT * FROM feed_actions WHERE time::DATE = '2022-11-14'"
FILTER_TRAILING_DAYS_SQL = f"SELECT * FROM feed_actions WHERE {REPORT_WEEK}"
FILTER_DATE_RANGE_SQL = f"SELECT * FROM feed_actions WHERE {TEST_WEEK}"
FILTER_CLOSED_BUCKETS_SQL = f"SELECT * FROM feed_actions WHERE {CLOSED_BUCKETS}"
FILTER_ARMS_SQL = "SELECT * FROM feed_actions WHERE exp_group IN (1, 2)"
FILTER_SEGMENT_SQL = "SELECT * FROM message_actions WHERE os = 'iOS'"
SELECT_RENAMED_SQL = "SELECT m.receiver_id AS user_id, m.user_id AS sender_id, time FROM message_actions m"

EVENT_DAY_SQL = """
    SELECT time::DATE AS date, received_at::DATE AS received_date, count(*) AS events
    FROM feed_actions GROUP BY ALL"""

BUCKET_START_SQL = f"""
    SELECT {BUCKET} AS ts, count(*) AS events FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL"""

RELATIVE_DAY_SQL = "SELECT time::DATE + 1 AS run_date, count(*) AS events FROM feed_actions GROUP BY ALL"
