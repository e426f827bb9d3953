"""Segment and slice labels, and number formatting for report messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, format_string, inline, lit, struct, when

PROFILE_COLUMNS = ("os", "gender", "age")
SLICE_COLUMNS = ("dimension", "dimension_value")

# Number formats used in messages: style -> (format string, scale factor applied before formatting).
NUMBER_FORMATS = {
    "count": ("%.0f", 1),
    "decimal": ("%.2f", 1),
    "percent": ("%.2f%%", 100),
    "three_digits": ("%.3g", 1),
    "four_digits": ("%.4g", 1),
}
NULL_LABEL = "n/a"


def gender_label(code: Column) -> Column:
    """Map 0 to ``female`` and 1 to ``male``; cast any other code to a string."""
    return (
        when(code == 0, "female").when(code == 1, "male").otherwise(code.cast("string"))
    )


def dimension_value(dimension: str) -> Column:
    """Convert a profile column to its string slice label."""
    column = col(dimension)
    return gender_label(column) if dimension == "gender" else column.cast("string")


def explode_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Explode into one row per case, with the case name in ``label_col`` followed by that case's columns."""
    structs = [
        struct(
            lit(case).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for case, columns in cases.items()
    ]
    return inline(array(*structs))


def explode_slices() -> Column:
    """Unpivot the profile columns into one (``dimension``, ``dimension_value``) row each."""
    return explode_cases(
        "dimension",
        {name: {"dimension_value": dimension_value(name)} for name in PROFILE_COLUMNS},
    )


def service_label(in_feed: Column, in_messages: Column) -> Column:
    """Return the audience segment of an active user: ``both``, ``feed`` or ``messages``."""
    return (
        when(in_feed & in_messages, "both").when(in_feed, "feed").otherwise("messages")
    )


def format_metric(value: Column, style: str) -> Column:
    """Format a number using a style from ``NUMBER_FORMATS``. Nulls are rendered as ``n/a``."""
    pattern, scale = NUMBER_FORMATS[style]
    formatted = format_string(pattern, value.cast("double") * scale)
    return when(value.isNull(), NULL_LABEL).otherwise(formatted)
