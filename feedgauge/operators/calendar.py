"""Date range and date spine helpers. Output size is bounded by the number of days, not by table size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from feedgauge.functions.clock import date_sequence


def distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the distinct non-null dates in ascending order."""
    return sorted(
        day for (day,) in df.select(date_col).distinct().collect() if day is not None
    )


def first_day(df: DataFrame) -> Column:
    """Return the earliest ``date`` as a scalar subquery."""
    return df.select(F.min("date")).scalar()


def last_day(df: DataFrame) -> Column:
    """Return the latest ``date`` as a scalar subquery."""
    return df.select(F.max("date")).scalar()


def date_spine(df: DataFrame) -> DataFrame:
    """Return one row per ``date`` from the earliest to the latest, including dates missing from the input."""
    date_range = df.select(date_sequence(F.min("date"), F.max("date")).alias("days"))
    return date_range.select(explode("days").alias("date"))
