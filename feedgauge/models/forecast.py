"""Forecast event counts per time bucket as a daily level multiplied by intraday seasonality.

The model runs on logs aggregated by bucket, which is 96 rows per metric per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    dayofweek,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    percentile,
    regr_sxx,
    regr_sxy,
    sequence,
    sqrt,
    unix_date,
)

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import (
    BUCKET_MINUTES,
    BUCKETS_PER_DAY,
    DateRange,
    event_day,
    minutes_interval,
)
from feedgauge.functions.measures import safe_divide, totals
from feedgauge.operators.events import (
    ACTIVITY_MEASURES,
    activity_rows,
    with_time_bucket,
)
from feedgauge.operators.filters import filter_date_range

# Outlier tolerance around a slot's median: this fraction of the median plus this many Poisson standard deviations.
ORDINARY_SHARE, ORDINARY_SIGMAS = 0.4, 4

# The event count at which a slot's own rate and the moving average of nearby slots are weighted equally.
NEIGHBOUR_WEIGHT = 2000
NEIGHBOUR_SLOTS = 2


def bucket_forecast(
    feed: DataFrame, messages: DataFrame, horizon: DateRange
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` counts of views, likes and messages for every bucket in ``horizon``.

    The model is trained on all rows before the horizon, and only those. The forecast is the median of a Poisson
    distribution with the predicted mean, because the median minimizes absolute error.
    """
    date_range = DateRange(date.min, horizon.last)
    events = with_time_bucket(
        activity_rows(
            filter_date_range(feed, date_range), filter_date_range(messages, date_range)
        )
    )
    counts = checkpoint(
        events.groupBy("ts")
        .agg(*totals(ACTIVITY_MEASURES))
        .unpivot("ts", list(ACTIVITY_MEASURES), "metric", "actual")
    )
    active_days = (
        counts.where(col("actual") > 0)
        .select("metric", event_day("ts").alias("date"))
        .distinct()
    )
    history = checkpoint(
        _exclude_anomalous_buckets(
            _zero_filled_buckets(active_days.where(col("date") < horizon.first), counts)
        )
    )
    future_days = (
        feed.sparkSession.range(horizon.days, numPartitions=1)
        .select(date_add(lit(horizon.first), col("id").cast("int")).alias("date"))
        .withColumn("metric", explode(lit(list(ACTIVITY_MEASURES))))
    )
    level = exp(col("log_level") + col("growth") * (unix_date("date") - col("day")))
    mean = col("rhythm") * coalesce(level, lit(1.0))
    return (
        _zero_filled_buckets(future_days, counts)
        .withColumn("weekday", dayofweek("date"))
        .join(_weekday_levels(history), ["metric", "weekday"], "left")
        .join(_daily_seasonality(history), ["metric", "slot"], "left")
        .select("metric", "ts", "actual", _poisson_median(mean).alias("forecast"))
    )


def _zero_filled_buckets(days: DataFrame, counts: DataFrame) -> DataFrame:
    """Expand each metric and day to one row per ``slot`` and join the counts, filling empty buckets with 0."""
    slots = days.withColumn("slot", explode(sequence(lit(0), lit(BUCKETS_PER_DAY - 1))))
    bucket_start = col("date").cast("timestamp_ntz") + minutes_interval(
        BUCKET_MINUTES
    ) * col("slot")
    return (
        slots.withColumn("ts", bucket_start)
        .join(counts, ["metric", "ts"], "left")
        .fillna(0, ["actual"])
    )


def _exclude_anomalous_buckets(history: DataFrame) -> DataFrame:
    """Filter out spikes and outages, and add each day's ``level`` relative to the average day."""
    slot_window = Window.partitionBy("metric", "slot")
    day_window = Window.partitionBy("metric", "date")
    median = col("median")
    tolerance = ORDINARY_SHARE * median + ORDINARY_SIGMAS * sqrt(median + 1)
    return (
        history.withColumn("median", percentile("actual", 0.5).over(slot_window))
        .where(F.abs(col("actual") - median) <= tolerance)
        .withColumn("usual", avg("actual").over(slot_window))
        .withColumn(
            "level",
            (F.sum("actual").over(day_window) + 1)
            / (F.sum("usual").over(day_window) + 1),
        )
    )


def _daily_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each slot's count at a daily level of 1, shrinking sparse slots toward the average of nearby slots."""
    slots = history.groupBy("metric", "slot").agg(*totals(("actual", "level")))
    smoothing_window = (
        Window.partitionBy("metric")
        .orderBy("slot")
        .rowsBetween(-NEIGHBOUR_SLOTS, NEIGHBOUR_SLOTS)
    )
    rate = safe_divide("actual", "level")
    weight = col("actual") / (col("actual") + NEIGHBOUR_WEIGHT)
    return slots.select(
        "metric",
        "slot",
        (weight * rate + (1 - weight) * avg(rate).over(smoothing_window)).alias(
            "rhythm"
        ),
    )


def _weekday_levels(history: DataFrame) -> DataFrame:
    """Fit the log level by least squares, with a mean per weekday and a shared daily ``growth`` rate."""
    daily_levels = history.groupBy("metric", "date").agg(
        log(F.max("level")).alias("log_level")
    )
    epoch_day = unix_date("date")
    metric_window = Window.partitionBy("metric")
    weekday_stats = daily_levels.groupBy(
        "metric", dayofweek("date").alias("weekday")
    ).agg(
        avg(epoch_day).alias("day"),
        avg("log_level").alias("log_level"),
        regr_sxy("log_level", epoch_day).alias("products"),
        regr_sxx("log_level", epoch_day).alias("squares"),
    )
    growth = safe_divide(
        F.sum("products").over(metric_window), F.sum("squares").over(metric_window)
    )
    return weekday_stats.withColumn("growth", coalesce(growth, lit(0.0)))


def _poisson_median(mean: Column) -> Column:
    """Return the standard approximation of the Poisson median, or 0 if the mean is null."""
    return greatest(floor(mean + 1 / 3 - safe_divide(lit(0.02), mean)), lit(0)).cast(
        "double"
    )
