"""DuckDB SQL equivalents of the queries in ``series``."""

from feedgauge.plans import alerts_sql as base


def build_scored_history_query(columns: str) -> str:
    return f"SELECT metric, ts, value, {columns} FROM ({base.SCORED_HISTORY})"


def build_chart_series_query(detector: str, names: str, values: str) -> str:
    return f"""
        WITH scored AS ({base.SCORED_HISTORY})
        SELECT metric AS chart, unnest([{names}]) AS series, ts, unnest([{values}]) AS value
        FROM scored WHERE metric IN (SELECT metric FROM scored WHERE detector = '{detector}')"""


FEED_BUCKETS_SQL = base.feed_buckets()
MESSAGE_BUCKETS_SQL = base.message_buckets()
ORDER_SERIES_SQL = f"{base.BUCKET_METRICS_SQL} ORDER BY ts"
LATEST_POINT_SQL = f"SELECT * FROM ({base.METRIC_SERIES_SQL}) QUALIFY ts = max(ts) OVER (PARTITION BY metric)"

ROLLING_QUARTILES_SQL = build_scored_history_query("q25, q75")
IQR_FENCES_SQL = build_scored_history_query("q25, q75, raw_low AS low, raw_up AS up")
SMOOTH_FENCES_SQL = build_scored_history_query(
    "q25, q75, chart_low AS low, chart_up AS up"
)
SEASONAL_SHIFT_SQL = build_scored_history_query("shifted_ts, shifted_value")
SEASONAL_BAND_SQL = build_scored_history_query(
    "mean, sigma, mean - 3 * sigma AS low, mean + 3 * sigma AS up"
)
PREVIOUS_VALUE_SQL = build_scored_history_query("previous AS baseline")
SAME_TIME_YESTERDAY_SQL = build_scored_history_query("yesterday AS baseline")
RELATIVE_DEVIATION_SQL = build_scored_history_query(
    "previous AS baseline, abs(1 - value / nullif(previous, 0)) AS deviation"
)

ALERT_MESSAGES_SQL = (
    f"SELECT *, {base.ALERT_TEXT} AS message FROM ({base.ALERT_BACKTEST_SQL})"
)
ALERT_BAND_SERIES_SQL = build_chart_series_query(
    "iqr", "'actual', 'low', 'up'", "value, chart_low, chart_up"
)
ALERT_OVERLAY_SERIES_SQL = build_chart_series_query(
    "seasonal", "'today', 'yesterday'", "value, shifted_value"
)
