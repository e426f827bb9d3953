"""Interquartile range (IQR) and seasonal anomaly detectors, and the cascade that combines them.

A series is keyed by the ``by`` columns, ordered by ``ts`` and has a ``value``. Offsets count rows, not time.
Each row is scored from itself and earlier rows only, so the same plan serves live checks and backtests.
A window with a missing or null value has no bounds, and a null never triggers an alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from feedgauge.functions.clock import BUCKETS_PER_DAY
from feedgauge.functions.measures import TOLERANCE, safe_divide, relative_deviation
from feedgauge.operators.buckets import METRICS, unpivot_metrics

BY_METRIC = ("metric",)
ALERT_COLUMNS = ("ts", "detector", "value", "baseline", "deviation")
IQR = "iqr"
SEASONAL = "seasonal"

# Fences are averaged over this many rows on either side.
SMOOTHING = 2


@dataclass(frozen=True)
class DetectorConfig:
    """Detector settings: IQR or sigma ``multiplier``, window ``length`` in rows, and rows per day (``period``)."""

    multiplier: float = 3
    length: int = 5
    period: int = BUCKETS_PER_DAY

    def __post_init__(self) -> None:
        if self.multiplier < 0 or not 1 <= self.length <= self.period:
            raise ValueError(
                f"the multiplier must not be negative, and a window must fit into a period: {self}"
            )

    @property
    def shift(self) -> int:
        """The smallest lag in the previous day's window, which is centred on ``period``."""
        return self.period - self.length // 2

    @property
    def recent_memory(self) -> int:
        """The lookback in rows, excluding the previous day's window."""
        return self.length - 1 + SMOOTHING

    @property
    def memory(self) -> int:
        """The total lookback in rows."""
        return max(self.recent_memory, self.shift + self.length - 1)


DEFAULT_DETECTOR_CONFIG = DetectorConfig()


def series_window(by: Sequence[str] = BY_METRIC) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by timestamp."""
    return Window.partitionBy(*by).orderBy("ts")


def _lagged_values(offsets: Iterable[int], by: Sequence[str]) -> Column:
    """Return an array of lagged values. A SQL string is much cheaper to build than Column objects."""
    keys = ", ".join(f"`{key}`" for key in by)
    lags = (
        f"lag(value, {offset}) OVER (PARTITION BY {keys} ORDER BY ts)"
        for offset in offsets
    )
    return expr(f"array({', '.join(lags)})")


def _quartile(sorted_col: str, length: int, quantile: float) -> Column:
    """Linearly interpolate a quantile of a sorted array (nulls first). Return null if any element is null."""
    index, fraction = divmod((length - 1) * quantile, 1)
    low = get(sorted_col, int(index))
    high = get(sorted_col, int(index) + 1)
    return when(
        get(sorted_col, 0).isNotNull(),
        low + (high - low) * fraction if fraction else low,
    ).cast("double")


def _with_mean_and_sigma(
    series: DataFrame, offsets: Sequence[int], by: Sequence[str]
) -> DataFrame:
    elements = [f"members[{index}]" for index in range(len(offsets))]
    sum_of_squares = " + ".join(
        f"({element} - mean) * ({element} - mean)" for element in elements
    )
    return (
        series.withColumn("members", _lagged_values(offsets, by))
        .withColumn("mean", expr(f"({' + '.join(elements)}) / {len(elements)}"))
        .withColumn("sigma", expr(f"sqrt(({sum_of_squares}) / {len(elements)})"))
        .drop("members")
    )


def is_out_of_bounds(lower: Column, upper: Column) -> Column:
    """Check whether ``value`` is outside a bound by more than rounding error. Null comparisons count as false."""
    value = col("value")
    return ((lower - value > TOLERANCE) | (value - upper > TOLERANCE)).eqNullSafe(True)


def rolling_quartiles(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Add ``q25`` and ``q75`` over the last ``length`` values, including the current row."""
    with_sorted_values = series.withColumn(
        "ordered", sort_array(_lagged_values(range(config.length), by))
    )
    quartiles = {
        "q25": _quartile("ordered", config.length, 0.25),
        "q75": _quartile("ordered", config.length, 0.75),
    }
    return with_sorted_values.withColumns(quartiles).drop("ordered")


def iqr_fences(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Add the quartiles and the unsmoothed IQR fences ``low`` and ``up``."""
    margin = config.multiplier * (col("q75") - col("q25"))
    fences = {"low": col("q25") - margin, "up": col("q75") + margin}
    return rolling_quartiles(series, config, by).withColumns(fences)


def smooth_fences(
    fences: DataFrame, causal: bool = False, by: Sequence[str] = BY_METRIC
) -> DataFrame:
    """Apply a moving average to ``low`` and ``up``: trailing for detection (``causal``), centred for charts."""
    frame = series_window(by).rowsBetween(-SMOOTHING, 0 if causal else SMOOTHING)
    return fences.withColumns({name: avg(name).over(frame) for name in ("low", "up")})


def seasonal_shift(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Add ``shifted_ts`` and ``shifted_value`` from the latest row of the previous day's window."""
    shifted = {
        f"shifted_{name}": lag(name, config.shift).over(series_window(by))
        for name in ("ts", "value")
    }
    return series.withColumns(shifted)


def seasonal_band(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Add ``mean``, population ``sigma``, ``low`` and ``up`` over the preceding and previous-day windows combined."""
    offsets = [
        *range(1, config.length + 1),
        *range(config.shift, config.shift + config.length),
    ]
    margin = config.multiplier * col("sigma")
    band = {"low": col("mean") - margin, "up": col("mean") + margin}
    return _with_mean_and_sigma(series, offsets, by).withColumns(band)


def previous_value(column: str = "value", by: Sequence[str] = BY_METRIC) -> Column:
    """Lag a column by one row to get the baseline for an IQR alert."""
    return lag(column).over(series_window(by))


def same_time_yesterday(
    column: str = "value",
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> Column:
    """Lag a column by one period to get the baseline for a seasonal alert."""
    return lag(column, config.period).over(series_window(by))


def _flag_anomalies(series: DataFrame) -> DataFrame:
    return series.withColumn(
        "is_anomaly", is_out_of_bounds(col("low"), col("up")).cast("int")
    )


def detect_iqr(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Add the quartiles, the smoothed fences and ``is_anomaly``, which is 1 for values outside the fences."""
    return _flag_anomalies(
        smooth_fences(iqr_fences(series, config, by), causal=True, by=by)
    )


def detect_seasonal(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Add the seasonal band and ``is_anomaly``, which is 1 for values outside the band."""
    return _flag_anomalies(seasonal_band(series, config, by))


def evaluate_detectors(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Add ``detector``, ``baseline``, ``baseline_ts`` and ``deviation``, which are null for rows without an alert.

    The IQR detector takes precedence over the seasonal detector, so each row triggers at most one alert.
    """
    is_anomaly = col("is_anomaly") == 1
    iqr_results = detect_iqr(series, config, by).select(
        *series.columns, is_anomaly.alias("beyond_fences")
    )
    detector = when(col("beyond_fences"), IQR).when(is_anomaly, SEASONAL)

    def get_baseline(column: str) -> Column:
        previous = previous_value(column, by)
        yesterday = same_time_yesterday(column, config, by)
        return when(col("detector") == IQR, previous).when(
            col("detector") == SEASONAL, yesterday
        )

    return (
        detect_seasonal(iqr_results, config, by)
        .select(*series.columns, detector.alias("detector"))
        .withColumns(
            {"baseline": get_baseline("value"), "baseline_ts": get_baseline("ts")}
        )
        .withColumn("deviation", relative_deviation("value", "baseline"))
    )


def filter_alerts(results: DataFrame) -> DataFrame:
    """Keep only the rows that triggered a detector."""
    return results.where(col("detector").isNotNull())


def alert_cascade(
    series: DataFrame,
    config: DetectorConfig = DEFAULT_DETECTOR_CONFIG,
    by: Sequence[str] = BY_METRIC,
) -> DataFrame:
    """Return all alerts over the full history of the series."""
    return filter_alerts(evaluate_detectors(series, config, by)).select(
        *by, *ALERT_COLUMNS
    )


def evaluate_latest_bucket(
    bucket_metrics: DataFrame, config: DetectorConfig, by: Sequence[str]
) -> DataFrame:
    """Evaluate the latest bucket of each metric for every group in a wide table of bucket metrics.

    Only the most recent rows and the previous day's window are needed. The rows in between are dropped and
    the period is shortened to match, which leaves 12 rows per series to score instead of up to 191.
    """
    num_skipped = max(config.shift - config.recent_memory - 1, 0)
    rows_back = col("rows_back")
    ranked = bucket_metrics.withColumn(
        "rows_back", row_number().over(Window.partitionBy(*by).orderBy(desc("ts"))) - 1
    )
    pruned = ranked.where(
        (rows_back <= config.recent_memory)
        | rows_back.between(config.shift, config.memory)
    )
    results = evaluate_detectors(
        unpivot_metrics(pruned),
        replace(config, period=config.period - num_skipped),
        [*by, "metric"],
    )
    return results.where(rows_back == 0).drop("rows_back")


def detector_sweep(
    series: DataFrame,
    lengths: Sequence[int] = (5, 9, 13),
    multipliers: Sequence[int] = (2, 3, 4, 5),
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute each rule's alert rate per metric, window length ``n`` and multiplier ``a``.

    Rule ``iqr`` matches ``detect_iqr``; rule ``sigma`` uses the mean and standard deviation of the ``n`` preceding
    values. Both sets of bounds are linear in ``a``, so the windows are computed once per length.
    """
    lower, upper, mean, spread = map(col, ("low", "up", "mean", "spread"))

    def build_rule_struct(name: str, n: int, *stats: Column) -> Column:
        fields = zip((lit(name), lit(n), *stats), ("rule", "n", "low", "up", "spread"))
        return struct(*(value.alias(field) for value, field in fields))

    # A leading null placeholder row is never scored, but keeps metrics with no buckets in the output.
    placeholders = series.sparkSession.range(1).select(
        explode(lit(list(metrics))).alias("metric")
    )
    scored = series.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "rules", array()
    )
    for n in lengths:
        quartiles = smooth_fences(
            iqr_fences(scored, DetectorConfig(multiplier=0, length=n)), causal=True
        )
        new_rules = array(
            build_rule_struct("iqr", n, lower, upper, upper - lower),
            build_rule_struct("sigma", n, mean, mean, col("sigma")),
        )
        scored = _with_mean_and_sigma(quartiles, range(1, n + 1), BY_METRIC).select(
            *series.columns, concat("rules", new_rules).alias("rules")
        )
    margin = col("a") * spread
    return (
        scored.select("metric", "value", inline("rules"))
        .withColumn("a", explode(lit(list(multipliers))))
        .groupBy("metric", "rule", "n", "a")
        .agg(
            count_if(col("value").isNotNull() & spread.isNotNull()).alias("judged"),
            count_if(is_out_of_bounds(lower - margin, upper + margin)).alias("alerts"),
        )
        .withColumn("alert_rate", safe_divide("alerts", "judged"))
    )
