"""DuckDB SQL equivalents of the queries in ``user_days``."""

from feedgauge.plans import engagement_sql as base
from feedgauge.plans.common_sql import GENDER

USER_FEED_DAILY_SQL = base.build_feed_daily_query()
USER_SENT_DAILY_SQL = base.build_sent_daily_query()
USER_RECEIVED_DAILY_SQL = base.build_received_daily_query()

FILL_MISSING_MEASURES_SQL = f"""
    SELECT f.*, coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
    FROM ({USER_FEED_DAILY_SQL}) f LEFT JOIN ({USER_RECEIVED_DAILY_SQL}) USING (user_id, event_date)"""

DROP_UNKNOWN_PROFILES_SQL = (
    f"SELECT * FROM ({base.USER_MESSAGE_DAILY_SQL}) WHERE os IS NOT NULL"
)
DECODE_GENDER_SQL = (
    f"SELECT * REPLACE ({GENDER} AS gender) FROM ({USER_FEED_DAILY_SQL})"
)

TAG_DIMENSION_SQL = f"""
    SELECT event_date, 'user_id' AS dimension, user_id::VARCHAR AS dimension_value,
        {", ".join(f"sum({name})::BIGINT AS {name}" for name in base.MEASURES)}
    FROM ({base.facts()}) GROUP BY event_date, user_id"""

UNION_SLICES_SQL = base.slices(base.facts(), width="BIGINT")
SLICE_BY_OS_SQL = f"SELECT * FROM ({UNION_SLICES_SQL}) WHERE dimension = 'os'"
SLICE_BY_GENDER_SQL = f"SELECT * FROM ({UNION_SLICES_SQL}) WHERE dimension = 'gender'"
SLICE_BY_AGE_SQL = f"SELECT * FROM ({UNION_SLICES_SQL}) WHERE dimension = 'age'"

CAST_MEASURES_SQL = base.ALL_SLICES
CREATE_SLICE_TABLE_SQL = base.ALL_SLICES

WRITE_SLICES_SQL = f"""
    WITH written AS ({base.ALL_SLICES})
    SELECT * FROM stored_slices WHERE event_date NOT IN (SELECT event_date FROM written)
    UNION ALL SELECT * FROM written"""
