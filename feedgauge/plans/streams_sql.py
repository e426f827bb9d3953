"""DuckDB SQL equivalents of the final output tables of ``streams``, computed over the full logs."""

from feedgauge.plans.alerts_sql import alerts, buckets
from feedgauge.plans.common_sql import BUCKET, build_welch_query, where
from feedgauge.plans.engagement_sql import ALL_SLICES
from feedgauge.plans.experiments_sql import build_experiment_units_query
from feedgauge.plans.logs_sql import MESSAGE_EVENT_COLUMNS
from feedgauge.plans.reports_sql import DAILY_FEED_KPIS_SQL

ARRIVED_ON_TIME = f"received_at < {BUCKET} + INTERVAL 30 MINUTES"

STREAM_BUCKET_METRICS_SQL = f"""
    {buckets(where("feed_actions", ARRIVED_ON_TIME), where("message_actions", ARRIVED_ON_TIME))}
    WHERE ts + INTERVAL 30 MINUTES <= greatest(
        (SELECT max(received_at) FROM feed_actions), (SELECT max(received_at) FROM message_actions))"""

STREAM_ALERTS_SQL = alerts(STREAM_BUCKET_METRICS_SQL)

LATE_ROWS = f"""
    SELECT {BUCKET} AS ts, time_bucket(INTERVAL 15 MINUTES, received_at) + INTERVAL 15 MINUTES AS revised_at,
        count(*) FILTER (in_feed) AS late_feed_rows, count(*) FILTER (NOT in_feed) AS late_message_rows
    FROM (SELECT time, received_at, true AS in_feed FROM feed_actions
        UNION ALL SELECT time, received_at, false FROM message_actions)
    WHERE NOT ({ARRIVED_ON_TIME}) GROUP BY ALL"""

BEFORE_REVISION = f"(SELECT revised_at, log.* FROM late JOIN {{}} log ON {BUCKET} = ts AND received_at < revised_at)"

STREAM_BUCKET_REVISIONS_SQL = f"""
    WITH late AS ({LATE_ROWS})
    SELECT * FROM late
    LEFT JOIN ({buckets(*map(BEFORE_REVISION.format, ("feed_actions", "message_actions")), "revised_at,")})
        USING (ts, revised_at)"""

STREAM_DAILY_SLICES_SQL = ALL_SLICES

STREAM_FEED_KPIS_SQL = DAILY_FEED_KPIS_SQL

STREAM_EXPERIMENT_MONITOR_SQL = f"""
    WITH compared AS (SELECT *, ctr AS value FROM ({build_experiment_units_query()}) WHERE user_id IS NOT NULL),
    pooled AS (
        SELECT experiment_id, count(*) FILTER (is_control) AS users_control,
            count(*) FILTER (NOT is_control) AS users_treatment,
            sum(likes) FILTER (is_control) / nullif(sum(views) FILTER (is_control), 0) AS ctr_control,
            sum(likes) FILTER (NOT is_control) / nullif(sum(views) FILTER (NOT is_control), 0) AS ctr_treatment
        FROM compared GROUP BY ALL
    )
    SELECT pooled.*, t, dof, p_value FROM pooled JOIN {build_welch_query("compared", "experiment_id")} USING (experiment_id)"""

STREAM_MESSAGE_DEDUP_SQL = f"SELECT DISTINCT {MESSAGE_EVENT_COLUMNS} FROM message_actions WHERE time IS NOT NULL"

STREAM_LIKE_ATTRIBUTION_SQL = """
    SELECT l.user_id, l.post_id, l.time AS like_time, max(v.time) AS view_time,
        (epoch_us(l.time) - epoch_us(max(v.time))) // 1000000 AS delay_seconds
    FROM feed_actions l LEFT JOIN (SELECT * FROM feed_actions WHERE action = 'view') v
        ON v.user_id = l.user_id AND v.post_id = l.post_id AND v.time BETWEEN l.time - INTERVAL 1 HOUR AND l.time
    WHERE l.action = 'like' AND l.user_id IS NOT NULL AND l.post_id IS NOT NULL AND l.time IS NOT NULL
    GROUP BY l.user_id, l.post_id, l.time"""
