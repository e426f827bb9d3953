"""DuckDB SQL equivalents of the ``alerts`` queries. ``keys`` is a SQL column list with a trailing comma."""

from feedgauge.plans.common_sql import (
    HAS_USER_AND_TIME,
    BUCKET,
    CLOSED_BUCKETS,
    FEED_COUNTS,
    unpivot_non_null_dimensions,
    where,
)

METRICS = ["feed_users", "views", "likes", "ctr", "message_users", "messages"]
ALERT_COLUMNS = "metric, ts, detector, value, baseline, deviation"


def feed_buckets(feed: str = "feed_actions", keys: str = "") -> str:
    return f"""
        SELECT {keys} {BUCKET} AS ts, count(DISTINCT user_id) AS feed_users, {FEED_COUNTS}
        FROM {feed} WHERE time IS NOT NULL GROUP BY ALL"""


def message_buckets(messages: str = "message_actions", keys: str = "") -> str:
    return f"""
        SELECT {keys} {BUCKET} AS ts, count(DISTINCT user_id) AS message_users, count(*) AS messages
        FROM {messages} WHERE time IS NOT NULL GROUP BY ALL"""


def buckets(
    feed: str = "feed_actions", messages: str = "message_actions", keys: str = ""
) -> str:
    return f"SELECT * FROM ({feed_buckets(feed, keys)}) JOIN ({message_buckets(messages, keys)}) USING ({keys} ts)"


def series(wide: str, keys: str = "") -> str:
    return f"""
        SELECT {keys} unnest({METRICS}) AS metric, ts,
            unnest([feed_users, views, likes, ctr, message_users, messages])::DOUBLE AS value
        FROM ({wide})"""


def score_series(series_sql: str, keys: str = "") -> str:
    """Build a query that adds the IQR and seasonal detector outputs to every row of the series."""
    window_spec = f"PARTITION BY {keys} metric ORDER BY ts"
    return f"""
        WITH windows AS (
            SELECT *,
                if(count(value) OVER five = 5, quantile_cont(value, 0.25) OVER five, NULL) AS q25,
                if(count(value) OVER five = 5, quantile_cont(value, 0.75) OVER five, NULL) AS q75,
                list_concat(list(value) OVER ({window_spec} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
                    list(value) OVER ({window_spec} ROWS BETWEEN 98 PRECEDING AND 94 PRECEDING)) AS ten
            FROM ({series_sql}) WINDOW five AS ({window_spec} ROWS 4 PRECEDING)
        ), bounds AS (
            SELECT *, q25 - 3 * (q75 - q25) AS raw_low, q75 + 3 * (q75 - q25) AS raw_up,
                if(list_count(ten) = 10, list_avg(ten), NULL) AS mean,
                if(list_count(ten) = 10, list_stddev_pop(ten), NULL) AS sigma
            FROM windows
        ), smoothed AS (
            SELECT *, avg(raw_low) OVER causal AS low, avg(raw_up) OVER causal AS up,
                avg(raw_low) OVER centred AS chart_low, avg(raw_up) OVER centred AS chart_up,
                lag(ts, 94) OVER ({window_spec}) AS shifted_ts, lag(value, 94) OVER ({window_spec}) AS shifted_value,
                lag(ts) OVER ({window_spec}) AS previous_ts, lag(value) OVER ({window_spec}) AS previous,
                lag(ts, 96) OVER ({window_spec}) AS yesterday_ts, lag(value, 96) OVER ({window_spec}) AS yesterday
            FROM bounds WINDOW causal AS ({window_spec} ROWS 2 PRECEDING),
                centred AS ({window_spec} ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
        )
        SELECT *, coalesce(value < low - 1e-9 OR value > up + 1e-9, false) AS beyond_fences,
            coalesce(abs(value - mean) > 3 * sigma + 1e-9, false) AS beyond_band,
            CASE WHEN beyond_fences THEN 'iqr' WHEN beyond_band THEN 'seasonal' END AS detector,
            CASE detector WHEN 'iqr' THEN previous WHEN 'seasonal' THEN yesterday END AS baseline,
            CASE detector WHEN 'iqr' THEN previous_ts WHEN 'seasonal' THEN yesterday_ts END AS baseline_ts,
            abs(1 - value / nullif(baseline, 0)) AS deviation
        FROM smoothed"""


def alerts(wide: str, keys: str = "") -> str:
    return f"SELECT {keys} {ALERT_COLUMNS} FROM ({score_series(series(wide, keys), keys)}) WHERE detector IS NOT NULL"


def events_as_of_polls(table: str) -> str:
    return f"""(
        SELECT * FROM job_runs JOIN {table} ON received_at <= started_at
            AND time >= started_at::DATE - 1 AND time < time_bucket(INTERVAL 15 MINUTES, started_at)
        WHERE job = 'alerts' AND outcome = 'success')"""


# Cast to DECIMAL to round half up, matching the alert messages; printf rounds half to even.
ALERT_TEXT = """if(detector IS NULL, NULL, concat_ws(chr(10), 'Metric ' || metric || ' at ' || ts,
    'Current value: ' || value::VARCHAR::DECIMAL(30, 2),
    'Deviation from ' || if(detector = 'iqr', 'the previous value', 'yesterday''s value') || ': '
        || coalesce((deviation * 100)::VARCHAR::DECIMAL(30, 2) || '%', 'n/a'),
    'Dashboard: https://dashboards.example.com/alerts'))"""

BUCKET_METRICS_SQL = buckets()
METRIC_SERIES_SQL = series(BUCKET_METRICS_SQL)

SCORED_HISTORY = score_series(METRIC_SERIES_SQL)
SCORED_SINCE_YESTERDAY = score_series(
    series(
        buckets(
            where("feed_actions", CLOSED_BUCKETS),
            where("message_actions", CLOSED_BUCKETS),
        )
    )
)

ALL_BUCKETS = f"""
    SELECT unnest(generate_series(min({BUCKET}), max({BUCKET}), INTERVAL 15 MINUTES)) AS ts
    FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions)"""

CURRENT_ALERTS_SQL = f"""
    SELECT {ALERT_COLUMNS}, {ALERT_TEXT} AS message FROM ({SCORED_SINCE_YESTERDAY}) QUALIFY ts = max(ts) OVER ()"""

IQR_BACKTEST_SQL = f"""
    SELECT metric, ts, value, q25, q75, low, up, beyond_fences::INTEGER AS is_anomaly FROM ({SCORED_HISTORY})"""

SEASONAL_BACKTEST_SQL = f"""
    SELECT metric, ts, value, mean, sigma, mean - 3 * sigma AS low, mean + 3 * sigma AS up,
        beyond_band::INTEGER AS is_anomaly
    FROM ({SCORED_HISTORY})"""

ALERT_BACKTEST_SQL = alerts(BUCKET_METRICS_SQL)

ALERT_CHART_SERIES_SQL = f"""
    SELECT metric, ts, value, chart_low AS low, chart_up AS up, shifted_ts, shifted_value
    FROM ({SCORED_SINCE_YESTERDAY})"""

SLICE_ALERTS_SQL = alerts(
    buckets(
        unpivot_non_null_dimensions("feed_actions"),
        unpivot_non_null_dimensions("message_actions"),
        "dimension, dimension_value,",
    ),
    "dimension, dimension_value,",
)

GAP_FILLED_ALERTS_SQL = alerts(
    f"""
    SELECT ts, ctr, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
        coalesce(message_users, 0) AS message_users, coalesce(messages, 0) AS messages
    FROM ({ALL_BUCKETS}) LEFT JOIN ({feed_buckets()}) USING (ts) LEFT JOIN ({message_buckets()}) USING (ts)"""
)

POLLED_BUCKETS = buckets(
    events_as_of_polls("feed_actions"), events_as_of_polls("message_actions"), "run_id,"
)

# In this query, x[1] is the value being scored and x[k + 1] is the value k buckets earlier.
ALERT_POLL_REPLAY_SQL = f"""
    WITH latest AS (
        SELECT run_id, metric, max(ts) AS ts, list(value ORDER BY ts DESC) AS x
        FROM ({series(POLLED_BUCKETS, "run_id,")}) GROUP BY run_id, metric
    ), verdicts AS (
        SELECT run_id, metric, ts, x[1] AS value, list_concat(x[2:6], x[95:99]) AS ten,
            [list_aggregate(five, 'quantile_cont', [0.25, 0.75])
                FOR five IN [x[1:5], x[2:6], x[3:7]] IF list_count(five) = 5] AS quartiles,
            CASE WHEN value < list_avg([q[1] - 3 * (q[2] - q[1]) FOR q IN quartiles]) - 1e-9 THEN 'iqr'
                WHEN value > list_avg([q[2] + 3 * (q[2] - q[1]) FOR q IN quartiles]) + 1e-9 THEN 'iqr'
                WHEN list_count(ten) = 10 AND abs(value - list_avg(ten)) > 3 * list_stddev_pop(ten) + 1e-9
                    THEN 'seasonal' END AS detector,
            if(detector = 'iqr', x[2], x[97]) AS baseline, abs(1 - value / nullif(baseline, 0)) AS deviation
        FROM latest
    )
    SELECT run_id, {ALERT_COLUMNS}, ts + INTERVAL 15 MINUTES <> time_bucket(INTERVAL 15 MINUTES, started_at) AS stale
    FROM verdicts JOIN job_runs USING (run_id) WHERE detector IS NOT NULL"""

ALERT_RECONCILIATION_SQL = f"""
    WITH sent AS MATERIALIZED ({ALERT_POLL_REPLAY_SQL}), raised AS MATERIALIZED ({ALERT_BACKTEST_SQL}), polled AS (
        SELECT metric, ts, true AS is_sent, run_id, started_at, chat, value AS sent_value
        FROM sent JOIN job_runs USING (run_id)
        UNION ALL
        SELECT metric, ts, false, run_id, started_at, chat, NULL
        FROM raised ANTI JOIN sent USING (metric, ts)
        LEFT JOIN job_runs ON job = 'alerts' AND outcome = 'success'
            AND time_bucket(INTERVAL 15 MINUTES, started_at) = ts + INTERVAL 15 MINUTES
    ), firsts AS (
        SELECT *, count(*) FILTER (is_sent) OVER (PARTITION BY metric, ts) AS times_sent FROM polled
        QUALIFY row_number() OVER (PARTITION BY metric, ts ORDER BY started_at, run_id) = 1
    )
    SELECT metric, ts,
        CASE WHEN is_sent THEN if(detector IS NULL, 'retracted', 'confirmed')
            ELSE if(run_id IS NULL, 'unpolled', 'missed') END AS status,
        times_sent, run_id, sent_value, final.value AS final_value,
        if(status = 'confirmed', NULL, coalesce(nullif(chat, ''), 'chat-duty')) AS recipient,
        if(status = 'confirmed', NULL, concat_ws(chr(10), 'Correction for metric ' || metric || ' at ' || ts,
            'Status of the alert: ' || status,
            'Final value: ' || coalesce(final.value::VARCHAR::DECIMAL(30, 2)::VARCHAR, 'n/a'))) AS message
    FROM firsts LEFT JOIN raised USING (metric, ts) JOIN ({METRIC_SERIES_SQL}) AS final USING (metric, ts)"""

OUTBOX_DELIVERY_SQL = f"""
    WITH polled AS MATERIALIZED (
        WITH job_runs AS (SELECT * REPLACE ('success' AS outcome) FROM main.job_runs)
        SELECT * FROM ({ALERT_POLL_REPLAY_SQL})
    ), reported AS (
        SELECT run_id, due_at, time::DATE AS date, count(DISTINCT user_id) AS users
        FROM job_runs JOIN feed_actions
            ON received_at <= started_at AND time::DATE BETWEEN started_at::DATE - 7 AND started_at::DATE - 1
        WHERE job = 'feed_report' GROUP BY ALL
    ), queued AS (
        SELECT run_id, 'alert' AS kind, metric AS subject, ts, value FROM polled
        UNION ALL
        SELECT run_id, 'feed_report', 'feed_report', due_at, arg_max(users, date) FROM reported GROUP BY run_id, due_at
    ), texts AS (
        SELECT *, coalesce(nullif(chat, ''), 'chat-default') AS recipient,
            count(*) OVER (PARTITION BY subject, ts, recipient) AS times_queued
        FROM queued JOIN job_runs USING (run_id)
        QUALIFY row_number() OVER (PARTITION BY subject, ts, recipient ORDER BY started_at, run_id) = 1
    )
    SELECT subject, ts, recipient, sha256(concat_ws(chr(10), kind, subject, ts, recipient)) AS message_id, value,
        run_id AS queued_by, times_queued,
        (SELECT first(later.run_id ORDER BY later.started_at, later.run_id) FROM job_runs later
            WHERE later.job = texts.job AND later.outcome = 'success'
                AND (later.started_at, later.run_id) >= (texts.started_at, texts.run_id)) AS delivered_by
    FROM texts"""

BUCKET_GAPS_SQL = f"""
    WITH counts AS (
        SELECT ts, (SELECT count(*) FROM feed_actions WHERE {BUCKET} = ts) AS feed,
            (SELECT count(*) FROM message_actions WHERE {BUCKET} = ts) AS messages
        FROM ({ALL_BUCKETS})
    ), silent AS (
        SELECT 'feed' AS log_name, ts, messages AS other FROM counts WHERE feed = 0
        UNION ALL SELECT 'messages', ts, feed FROM counts WHERE messages = 0
    )
    SELECT log_name, min(ts) AS gap_start, max(ts) + INTERVAL 15 MINUTES AS gap_end, count(*) AS buckets,
        sum(other)::BIGINT AS other_log_rows
    FROM (SELECT *, ts - INTERVAL 15 MINUTES * row_number() OVER (PARTITION BY log_name ORDER BY ts) AS gap
        FROM silent)
    GROUP BY log_name, gap"""

DETECTOR_SWEEP_SQL = f"""
    WITH listed AS (
        SELECT * FROM unnest({METRICS}) names(metric) LEFT JOIN ({METRIC_SERIES_SQL}) USING (metric)
    ), windows AS (
        SELECT *, list(value) OVER (w ROWS n - 1 PRECEDING) AS latest,
            list(value) OVER (w ROWS BETWEEN n PRECEDING AND 1 PRECEDING) AS earlier
        FROM (SELECT *, unnest([2, 3, 4, 5]) AS a FROM (SELECT *, unnest([5, 9, 13]) AS n FROM listed))
        WINDOW w AS (PARTITION BY metric, n, a ORDER BY ts)
    ), shapes AS (
        SELECT *, if(list_count(latest) = n, list_aggregate(latest, 'quantile_cont', 0.25), NULL) AS q25,
            list_aggregate(latest, 'quantile_cont', 0.75) AS q75,
            if(list_count(earlier) = n, list_avg(earlier), NULL) AS mean, list_stddev_pop(earlier) AS sigma
        FROM windows
    ), bounds AS (
        SELECT metric, 'iqr' AS rule, n, a, value, avg(q25 - a * (q75 - q25)) OVER causal AS low,
            avg(q75 + a * (q75 - q25)) OVER causal AS up
        FROM shapes WINDOW causal AS (PARTITION BY metric, n, a ORDER BY ts ROWS 2 PRECEDING)
        UNION ALL SELECT metric, 'sigma', n, a, value, mean - a * sigma, mean + a * sigma FROM shapes
    )
    SELECT metric, rule, n, a, count(value + low) AS judged,
        count(*) FILTER (value < low - 1e-9 OR value > up + 1e-9) AS alerts, alerts / nullif(judged, 0) AS alert_rate
    FROM bounds GROUP BY metric, rule, n, a"""

ALERT_EPISODES_SQL = f"""
    SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS alerts,
        count(*) FILTER (detector = 'iqr') AS iqr_alerts, string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics,
        max(deviation) AS max_deviation
    FROM (SELECT *, ts - INTERVAL 15 MINUTES * dense_rank() OVER (ORDER BY ts) AS episode FROM ({ALERT_BACKTEST_SQL}))
    GROUP BY episode"""

ALERT_DRILLDOWN_SQL = f"""
    WITH events AS (
        SELECT action || 's' AS metric, {BUCKET} AS bucket, os, gender, age FROM feed_actions
        WHERE action IN ('view', 'like')
        UNION ALL SELECT 'messages', {BUCKET}, os, gender, age FROM message_actions
    ), compared AS (
        SELECT metric, ts, unnest([ts, baseline_ts]) AS bucket FROM ({SCORED_HISTORY}) WHERE detector IS NOT NULL
    ), changes AS (
        SELECT metric, ts, dimension, dimension_value, count(*) FILTER (bucket = ts) AS value,
            count(*) FILTER (bucket <> ts) AS baseline, value - baseline AS change
        FROM compared JOIN {unpivot_non_null_dimensions("events")} USING (metric, bucket)
        GROUP BY metric, ts, dimension, dimension_value
    )
    SELECT metric, ts, dimension,
        (row_number() OVER (PARTITION BY metric, ts, dimension ORDER BY abs(change) DESC, dimension_value))::INTEGER
            AS place,
        dimension_value, value, baseline, change
    FROM changes WHERE change <> 0 QUALIFY place <= 3"""

DAILY_SENDER_COUNTS = f"""
    SELECT user_id AS metric, time::DATE AS ts, count(*) AS value, count(DISTINCT receiver_id) AS receivers
    FROM message_actions WHERE {HAS_USER_AND_TIME} GROUP BY ALL"""

SENDER_BURST_ALERTS_SQL = f"""
    SELECT metric AS user_id, ts AS date, value AS messages, up, previous AS previous_messages, receivers
    FROM ({score_series(DAILY_SENDER_COUNTS)}) WHERE value > up + 1e-9"""
