"""DuckDB SQL equivalents of the ``engagement`` queries."""

from __future__ import annotations

from feedgauge.plans.common_sql import (
    HAS_USER_AND_TIME,
    LIKES,
    VIEWS,
    unpivot_dimensions,
    where,
)
from feedgauge.sources.schemas import MEASURES

ALL_MEASURES = ", ".join(MEASURES)
BEFORE_NIGHTLY_LOAD = "received_at < time::DATE + INTERVAL 47 HOURS"


def build_feed_daily_query(feed: str = "feed_actions") -> str:
    return f"""
        SELECT user_id, time::DATE AS event_date, os, gender, age, {VIEWS} AS views, {LIKES} AS likes
        FROM {feed} WHERE {HAS_USER_AND_TIME} GROUP BY ALL"""


def build_sent_daily_query(messages: str = "message_actions") -> str:
    return f"""
        SELECT user_id, time::DATE AS event_date, os, gender, age,
            count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM {messages} WHERE {HAS_USER_AND_TIME} GROUP BY ALL"""


def build_received_daily_query(messages: str = "message_actions") -> str:
    return f"""
        SELECT receiver_id AS user_id, time::DATE AS event_date,
            count(*) AS messages_received, count(DISTINCT m.user_id) AS users_received
        FROM {where(messages, HAS_USER_AND_TIME)} m WHERE receiver_id IS NOT NULL GROUP BY ALL"""


def facts(
    feed: str = "feed_actions",
    messages: str = "message_actions",
    receives: str = "messages_sent > 0",
) -> str:
    coalesced_measures = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in MEASURES
    )
    return f"""
        WITH active AS (
            SELECT user_id, event_date, os, gender, age, max(views) AS views, max(likes) AS likes,
                max(messages_sent) AS messages_sent, max(users_sent) AS users_sent
            FROM ({build_feed_daily_query(feed)} UNION ALL BY NAME {build_sent_daily_query(messages)}) GROUP BY ALL
        )
        SELECT a.user_id, a.event_date, os, gender, age, {coalesced_measures}
        FROM active a LEFT JOIN ({build_received_daily_query(messages)}) r
            ON a.user_id = r.user_id AND a.event_date = r.event_date AND {receives}
        WHERE os IS NOT NULL"""


def slices(user_days_query: str, width: str = "INTEGER") -> str:
    sums = ", ".join(f"sum({name})::{width} AS {name}" for name in MEASURES)
    return f"""
        WITH user_days AS ({user_days_query})
        SELECT event_date, dimension, dimension_value, {sums} FROM {unpivot_dimensions("user_days")} GROUP BY ALL"""


ALL_SLICES = slices(facts())

USER_DAY_FACTS_SQL = facts()

USER_MESSAGE_DAILY_SQL = f"""
    SELECT user_id, event_date, os, gender, age,
        coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
        coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
    FROM ({build_sent_daily_query()}) FULL JOIN ({build_received_daily_query()}) USING (user_id, event_date)"""

DAILY_SLICES_SQL = f"SELECT * FROM ({ALL_SLICES}) WHERE event_date = '2022-11-14'"

SLICE_DAY_REPLACE_SQL = f"""
    SELECT * FROM stored_slices WHERE event_date <> '2022-11-14' UNION ALL {DAILY_SLICES_SQL}"""

SLICE_BACKFILL_SQL = f"""
    SELECT * FROM ({ALL_SLICES}) WHERE event_date NOT IN (SELECT event_date FROM stored_slices)"""

SLICES_WITH_FEED_RECEIPTS_SQL = slices(facts(receives="true"), width="BIGINT")

SLICE_LATE_RESTATEMENT_SQL = f"""
    WITH first_loads AS (
        {slices(facts(where("feed_actions", BEFORE_NIGHTLY_LOAD), where("message_actions", BEFORE_NIGHTLY_LOAD)))}
    )
    SELECT *, NOT EXISTS (
        SELECT * FROM first_loads f WHERE f.event_date = c.event_date AND f.dimension = c.dimension
            AND f.dimension_value IS NOT DISTINCT FROM c.dimension_value) AS is_new
    FROM (({ALL_SLICES}) EXCEPT SELECT * FROM first_loads) c"""

SLICE_TABLE_REPAIR_SQL = f"""
    WITH cleaned AS (
        SELECT * REPLACE (CASE WHEN dimension = 'age' AND ends_with(dimension_value, '.0')
            THEN left(dimension_value, -2) ELSE dimension_value END AS dimension_value)
        FROM stored_slices
    ), kept AS (
        SELECT *, count(*) OVER (PARTITION BY event_date, dimension, dimension_value) AS copies FROM cleaned
        QUALIFY row_number() OVER (
            PARTITION BY event_date, dimension, dimension_value ORDER BY [{ALL_MEASURES}] DESC) = 1
    ), dimensions AS (
        SELECT event_date, dimension, [{", ".join(f"sum({name})" for name in MEASURES)}] AS totals
        FROM kept WHERE dimension IN ('os', 'gender', 'age') GROUP BY ALL
    )
    SELECT *, event_date IN (
        SELECT event_date FROM dimensions GROUP BY ALL HAVING count(*) = 3 AND count(DISTINCT totals) = 1
    ) AS balanced
    FROM kept"""

RECEIPT_LOSS_AUDIT_SQL = f"""
    WITH sent AS ({build_sent_daily_query()}), feed AS ({build_feed_daily_query()}), deliveries AS (
        SELECT time::DATE AS day,
            (SELECT count(*) FROM sent s
                WHERE s.user_id = m.receiver_id AND s.event_date = m.time::DATE AND s.os IS NOT NULL) AS k,
            EXISTS (SELECT * FROM feed f
                WHERE f.user_id = m.receiver_id AND f.event_date = m.time::DATE AND f.os IS NOT NULL) AS in_feed
        FROM message_actions m WHERE {HAS_USER_AND_TIME} AND receiver_id IS NOT NULL
    )
    SELECT day AS event_date, count(*) AS delivered, sum(k)::BIGINT AS counted,
        sum(greatest(k - 1, 0))::BIGINT AS overcounted,
        count(*) FILTER (k = 0 AND in_feed) AS lost_feed_user,
        count(*) FILTER (k = 0 AND NOT in_feed) AS lost_unknown
    FROM deliveries GROUP BY ALL"""

STORED_USER_DAYS_SQL = USER_DAY_FACTS_SQL
