"""DuckDB SQL equivalents of the ``behaviour`` queries."""

from feedgauge.plans.common_sql import HAS_USER_AND_TIME, LIKES, VIEWS

USER_SESSIONS_SQL = f"""
    WITH events AS (
        SELECT user_id, time, action, post_id, true AS in_feed FROM feed_actions WHERE {HAS_USER_AND_TIME}
        UNION ALL SELECT user_id, time, NULL, NULL, false FROM message_actions WHERE {HAS_USER_AND_TIME}
    ), openings AS (
        SELECT user_id, time AS first_time FROM events
        QUALIFY coalesce(time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTES, true)
    )
    SELECT events.user_id, first_time, max(time) AS last_time,
        CASE WHEN bool_and(in_feed) THEN 'feed' WHEN bool_or(in_feed) THEN 'both' ELSE 'messages' END AS app,
        {VIEWS} AS views, {LIKES} AS likes, count(*) FILTER (NOT in_feed) AS messages,
        count(DISTINCT post_id) FILTER (action = 'view') AS posts
    FROM events ASOF JOIN openings ON events.user_id = openings.user_id AND time >= first_time
    GROUP BY ALL"""

MESSAGE_REPLY_TIMES_SQL = """
    WITH sent AS (
        SELECT DISTINCT user_id, receiver_id, time FROM message_actions
        WHERE user_id <> receiver_id AND time IS NOT NULL
    ), waits AS (
        SELECT sent.time::DATE AS date,
            CASE WHEN reply.time <= sent.time + INTERVAL 24 HOURS
                THEN (epoch_us(reply.time) - epoch_us(sent.time)) // 1000000 END AS wait
        FROM sent ASOF LEFT JOIN sent AS reply
            ON sent.user_id = reply.receiver_id AND sent.receiver_id = reply.user_id AND sent.time < reply.time
    )
    SELECT date, count(*) AS messages, count(wait) AS answered, count(wait) / count(*) AS reply_rate,
        quantile_cont(wait, 0.5) AS median_wait, quantile_cont(wait, 0.9) AS p90_wait
    FROM waits GROUP BY date"""

USER_PROFILE_HISTORY_SQL = f"""
    WITH events AS (
        SELECT user_id, time, os, gender, age FROM feed_actions
        UNION ALL SELECT user_id, time, os, gender, age FROM message_actions
    ), shown AS (
        SELECT * FROM events WHERE {HAS_USER_AND_TIME} AND os IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id, time ORDER BY os DESC, gender DESC NULLS LAST, age DESC NULLS LAST)
    ), changes AS (
        SELECT * FROM shown WINDOW history AS (PARTITION BY user_id ORDER BY time)
        QUALIFY os IS DISTINCT FROM lag(os) OVER history OR gender IS DISTINCT FROM lag(gender) OVER history
            OR age IS DISTINCT FROM lag(age) OVER history
    )
    SELECT user_id, time AS valid_from, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to,
        os, gender, age
    FROM changes"""

ACTIVATION_FUNNEL_SQL = f"""
    WITH starts AS (
        SELECT user_id, min(time) AS start, start + INTERVAL 168 HOURS AS deadline
        FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
        WHERE {HAS_USER_AND_TIME} GROUP BY user_id
    ), letters AS (SELECT * FROM message_actions WHERE user_id <> receiver_id),
    viewed AS (
        SELECT user_id, min(time) AS reached FROM feed_actions WHERE action = 'view' GROUP BY user_id
    ), liked AS (
        SELECT user_id, min(time) AS reached FROM viewed JOIN feed_actions USING (user_id)
        WHERE action = 'like' AND time >= viewed.reached GROUP BY user_id
    ), wrote AS (
        SELECT user_id, min(time) AS reached FROM liked JOIN letters USING (user_id)
        WHERE time >= liked.reached GROUP BY user_id
    ), answered AS (
        SELECT wrote.user_id, min(back.time) AS reached
        FROM wrote JOIN letters sent ON sent.user_id = wrote.user_id AND sent.time >= wrote.reached
        JOIN letters back ON back.user_id = sent.receiver_id AND back.receiver_id = sent.user_id
            AND back.time > sent.time
        GROUP BY wrote.user_id
    ), steps AS (
        SELECT start::DATE AS cohort_date, start, deadline, unnest([1, 2, 3, 4]) AS step,
            unnest(['view', 'like', 'message', 'answer']) AS step_name,
            unnest([viewed.reached, liked.reached, wrote.reached, answered.reached]) AS moment
        FROM starts LEFT JOIN viewed USING (user_id) LEFT JOIN liked USING (user_id)
        LEFT JOIN wrote USING (user_id) LEFT JOIN answered USING (user_id)
    )
    SELECT cohort_date, step, step_name, count(*) AS cohort_users, count(*) FILTER (moment < deadline) AS users,
        median((epoch_us(moment) - epoch_us(start)) / 1e6) FILTER (moment < deadline) AS median_seconds
    FROM steps GROUP BY ALL"""
