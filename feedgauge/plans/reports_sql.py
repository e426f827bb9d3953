"""DuckDB SQL equivalents of the ``reports`` queries."""

from feedgauge.plans.common_sql import (
    HAS_USER_AND_TIME,
    FEED_COUNTS,
    REPORT_WEEK,
    unpivot_non_null_dimensions,
)

IN_REPORT_WEEK = "date BETWEEN '2022-11-08' AND '2022-11-14'"

USER_SERVICE_DAYS = f"""
    SELECT user_id, time::DATE AS date, 'feed' AS service FROM feed_actions WHERE {HAS_USER_AND_TIME}
    UNION SELECT user_id, time::DATE, 'messages' FROM message_actions WHERE {HAS_USER_AND_TIME}"""

SEGMENTS = f"""
    SELECT user_id, date, CASE WHEN count(*) = 2 THEN 'both' ELSE min(service) END AS app
    FROM ({USER_SERVICE_DAYS}) GROUP BY ALL"""

CALENDAR = f"SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM ({USER_SERVICE_DAYS})"


def build_ctr_format_expr(digits: int) -> str:
    """Build SQL that formats CTR. An epsilon forces half-up rounding to match the reports; printf rounds half-even."""
    exponent = f"split_part(printf('%.{digits - 1}e', ctr), 'e', 2)::INTEGER"
    return f"coalesce(printf('%.' || ({digits - 1} - {exponent}) || 'f', ctr * (1 + 1e-15)), 'n/a')"


FEED_REPORT_TEXT = f"""concat_ws(chr(10), 'Feed report for ' || date, 'Active users: ' || users,
    'Views: ' || views, 'Likes: ' || likes, 'CTR: ' || {build_ctr_format_expr(4)})"""

DAILY_FEED_KPIS_SQL = f"""
    SELECT time::DATE AS date, count(DISTINCT user_id) AS users, {FEED_COUNTS}
    FROM feed_actions WHERE time IS NOT NULL GROUP BY ALL"""

DAILY_MESSAGES = """
    SELECT time::DATE AS date, count(*) AS messages FROM message_actions WHERE time IS NOT NULL GROUP BY ALL"""

DAILY_ACTIVITY = f"""
    SELECT date, views, likes, messages FROM ({DAILY_FEED_KPIS_SQL}) JOIN ({DAILY_MESSAGES}) USING (date)"""

AUDIENCE_BY_SERVICE_SQL = (
    f"SELECT date, app, count(*) AS users FROM ({SEGMENTS}) GROUP BY ALL"
)

FEED_REPORT_SQL = f"""
    SELECT *, 'chat-default' AS recipient, {FEED_REPORT_TEXT} AS message
    FROM ({DAILY_FEED_KPIS_SQL}) WHERE {IN_REPORT_WEEK} ORDER BY date DESC LIMIT 1"""

APP_REPORT_SQL = f"""
    WITH audience AS (SELECT * FROM ({AUDIENCE_BY_SERVICE_SQL}) WHERE {IN_REPORT_WEEK}),
    latest AS (SELECT date, sum(users)::BIGINT AS users_total FROM audience GROUP BY ALL ORDER BY date DESC LIMIT 1)
    SELECT date, users_total,
        (SELECT sum(users)::BIGINT FROM (FROM audience ORDER BY date DESC, app DESC LIMIT 2)) AS users_reported,
        views, likes, messages, 'chat-default' AS recipient,
        concat_ws(chr(10), 'App report for ' || date, 'Active users: ' || users_total,
            'Views: ' || coalesce(views::VARCHAR, 'n/a'), 'Likes: ' || coalesce(likes::VARCHAR, 'n/a'),
            'Messages: ' || coalesce(messages::VARCHAR, 'n/a')) AS message
    FROM latest LEFT JOIN ({DAILY_ACTIVITY}) USING (date)"""

REPORT_OUTBOX_SQL = f"""
    WITH runs AS (
        SELECT * FROM job_runs WHERE job = 'feed_report' AND outcome = 'success'
        QUALIFY row_number() OVER (PARTITION BY due_at ORDER BY started_at, run_id) = 1
    ), seen AS (
        SELECT due_at, run_id, coalesce(nullif(chat, ''), 'chat-default') AS recipient, time::DATE AS date,
            count(DISTINCT user_id) AS users, {FEED_COUNTS}
        FROM runs JOIN feed_actions
            ON received_at <= started_at AND time::DATE BETWEEN started_at::DATE - 7 AND started_at::DATE - 1
        GROUP BY ALL
    )
    SELECT *, {FEED_REPORT_TEXT} AS message FROM seen QUALIFY date = max(date) OVER (PARTITION BY run_id)"""

REPORT_CHART_SERIES_SQL = f"""
    SELECT * FROM (
        SELECT 'feed' AS chart, unnest(['users', 'views', 'likes', 'ctr']) AS series, date,
            unnest([users, views, likes, ctr])::DOUBLE AS value
        FROM ({DAILY_FEED_KPIS_SQL})
        UNION ALL SELECT 'activity', unnest(['views', 'likes', 'messages']), date, unnest([views, likes, messages])
        FROM ({DAILY_ACTIVITY})
        UNION ALL SELECT if(app = 'both', 'both_services', 'single_service'), app, date, users
        FROM ({AUDIENCE_BY_SERVICE_SQL})
    ) WHERE {IN_REPORT_WEEK}"""

PROFILE_CUBE_SQL = f"""
    SELECT time::DATE AS event_date,
        coalesce(nullif(concat_ws(',', if(grouping(os) = 0, 'os', NULL), if(grouping(gender) = 0, 'gender', NULL),
            if(grouping(age) = 0, 'age', NULL)), ''), 'all') AS dimensions,
        os, gender, age, count(DISTINCT user_id) AS users, count(*) FILTER (action = 'view') AS views,
        count(*) FILTER (action = 'like') AS likes, count(is_message) AS messages
    FROM (FROM feed_actions UNION ALL BY NAME SELECT *, true AS is_message FROM message_actions)
    WHERE {HAS_USER_AND_TIME} GROUP BY time::DATE, CUBE (os, gender, age)"""

SLICE_WEEK_OVER_WEEK_SQL = f"""
    SELECT dimension, dimension_value,
        count(DISTINCT user_id) FILTER (recent) AS users,
        count(DISTINCT user_id) FILTER (NOT recent) AS previous_users,
        users / nullif(previous_users, 0) AS users_ratio,
        count(*) FILTER (recent AND action = 'like') / nullif(count(*) FILTER (recent AND action = 'view'), 0) AS ctr,
        count(*) FILTER (NOT recent AND action = 'like')
            / nullif(count(*) FILTER (NOT recent AND action = 'view'), 0) AS previous_ctr,
        ctr / nullif(previous_ctr, 0) AS ctr_ratio
    FROM (SELECT *, {REPORT_WEEK} AS recent FROM {unpivot_non_null_dimensions("feed_actions")})
    WHERE time::DATE BETWEEN '2022-11-01' AND '2022-11-14' GROUP BY dimension, dimension_value"""

TOP_USERS_DAILY_SQL = f"""
    WITH events AS (
        SELECT time, action || 's' AS measure, user_id FROM feed_actions
        WHERE {HAS_USER_AND_TIME} AND action IN ('view', 'like')
        UNION ALL SELECT time, 'messages_sent', user_id FROM message_actions WHERE {HAS_USER_AND_TIME}
        UNION ALL SELECT time, 'messages_received', receiver_id FROM message_actions
        WHERE {HAS_USER_AND_TIME} AND receiver_id IS NOT NULL
    ), amounts AS (SELECT time::DATE AS date, measure, user_id, count(*) AS amount FROM events GROUP BY ALL)
    SELECT date, measure,
        (row_number() OVER (PARTITION BY date, measure ORDER BY amount DESC, user_id))::INTEGER AS place,
        user_id, amount, amount / sum(amount) OVER (PARTITION BY date, measure) AS share
    FROM amounts QUALIFY place <= 10"""

EXACT_ROLLING_USERS = f"""
    SELECT s.service, window_days, c.date, count(DISTINCT user_id) AS users
    FROM ({CALENDAR}) c
    JOIN unnest(['feed', 'messages', 'any']) s(service) ON true
    JOIN unnest([1, 7, 28]) w(window_days) ON true
    LEFT JOIN ({USER_SERVICE_DAYS}) v
        ON v.date <= c.date AND v.date > c.date - window_days AND s.service IN (v.service, 'any')
    GROUP BY ALL"""

ROLLING_ACTIVE_USERS_SQL = f"""
    SELECT service, date, max(users) FILTER (window_days = 1) AS daily_users,
        max(users) FILTER (window_days = 7) AS weekly_users, daily_users / nullif(weekly_users, 0) AS stickiness
    FROM ({EXACT_ROLLING_USERS}) GROUP BY service, date"""

AUDIENCE_TRANSITIONS_SQL = f"""
    WITH segments AS ({SEGMENTS})
    SELECT date, coalesce(earlier.app, 'none') AS from_app, coalesce(segments.app, 'none') AS to_app,
        count(*) AS users
    FROM (SELECT user_id, date + 1 AS date, app FROM segments) earlier FULL JOIN segments USING (user_id, date)
    WHERE date > (SELECT min(date) FROM segments) AND date <= (SELECT max(date) FROM segments)
    GROUP BY ALL"""

COHORT_RETENTION_SQL = f"""
    WITH segments AS ({SEGMENTS}),
    members AS (SELECT user_id, min(date) AS cohort_date, arg_min(app, date) AS first_app FROM segments GROUP BY ALL)
    SELECT cohort_date, first_app, (c.date - cohort_date)::INTEGER AS day_number, count(*) AS cohort_users,
        count(s.user_id) AS active_users, count(s.user_id) / count(*) AS retention
    FROM members m JOIN ({CALENDAR}) c ON c.date >= cohort_date
    LEFT JOIN segments s ON s.user_id = m.user_id AND s.date = c.date
    GROUP BY ALL"""
