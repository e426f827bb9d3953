"""Parsing and validation of raw export lines.

Both parsers take a ``line`` column and add the typed event columns and a rejection ``reason``. Rejected lines get
the first matching reason and null event columns; valid lines have a null reason.

- ``shape``: the line is not a well-formed record in its format
- ``type``: a value does not match its declared column type
- ``missing``: a required value is null
- ``action``: a feed event is neither a view nor a like
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    nullif,
    schema_of_variant,
    size,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from feedgauge.functions.measures import is_like, is_view
from feedgauge.sources.schemas import (
    FEED_EVENT_SCHEMA,
    MESSAGE_EVENT_SCHEMA,
    STRING,
    TIMESTAMP,
)

# Casts alone are too permissive: they accept padding, plus signs and partial timestamps.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

TSV_NULL_MARKER = r"\N"

# JSON keys of a message line, in ``MESSAGE_EVENT_SCHEMA`` order. The ``reciever_id`` typo comes from the exporter.
MESSAGE_KEYS = ("user_id", "reciever_id", "time", "os", "gender", "age")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines of eight tab-separated fields. Nothing is trimmed, unquoted or unescaped."""
    split_df = lines.withColumn("fields", split("line", "\t"))
    raw_cols = [
        nullif(get("fields", i), lit(TSV_NULL_MARKER))
        for i in range(len(FEED_EVENT_SCHEMA))
    ]
    reason = (
        when(~size("fields").eqNullSafe(len(FEED_EVENT_SCHEMA)), "shape")
        .when(col("mistyped"), "type")
        .when(_any_null("user_id", "time"), "missing")
        .when(~(is_view() | is_like()), "action")
    )
    return _with_rejection_reason(
        _with_typed_columns(split_df, raw_cols, FEED_EVENT_SCHEMA),
        reason,
        lines.columns,
        FEED_EVENT_SCHEMA,
    )


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate one JSON object per line. Integers may be quoted, and unknown keys are ignored."""
    record = get("records", 0)
    raw_cols = [record[key] for key in MESSAGE_KEYS]
    reason = (
        when(~col("well_formed"), "shape")
        .when(col("mistyped") | ~_is_string_or_null(record["os"], "os"), "type")
        .when(_any_null("user_id", "receiver_id", "time"), "missing")
    )
    typed_df = _with_typed_columns(
        _with_json_records(lines), raw_cols, MESSAGE_EVENT_SCHEMA
    )
    return _with_rejection_reason(typed_df, reason, lines.columns, MESSAGE_EVENT_SCHEMA)


def _with_json_records(lines: DataFrame) -> DataFrame:
    """Add a ``records`` array, whose first element is the parsed JSON object, and a ``well_formed`` flag.

    ``from_json`` stops after the first value and ignores trailing content. Each line is therefore wrapped
    in an array that ends with a sentinel derived from the line's hash: the sentinel is the second element
    only if the line contains exactly one value.
    """
    sentinel = xxhash64("line").cast("string")
    wrapped_json = concat(lit("["), "line", lit(',{"seal":"'), sentinel, lit('"}]'))
    fields_ddl = ", ".join(f"{key} string" for key in (*MESSAGE_KEYS, "seal"))
    parsed_df = lines.withColumn(
        "records", from_json(wrapped_json, f"array<struct<{fields_ddl}>>", STRICT_JSON)
    )
    is_well_formed = get("records", 0).isNotNull() & get("records", 1)[
        "seal"
    ].eqNullSafe(sentinel)
    return parsed_df.withColumn("well_formed", is_well_formed)


def _is_string_or_null(raw_col: Column, key: str) -> Column:
    """Check whether the JSON value at ``key`` is a string or null.

    A string schema coerces any JSON value to text, so ambiguous values are reparsed as variants to get their type.
    """
    is_unambiguous_string = raw_col.rlike(r"\A[A-Za-z]") & ~raw_col.isin(
        "true", "false"
    )
    json_type = schema_of_variant(from_json("line", f"{key} variant")[key])
    return raw_col.isNull() | is_unambiguous_string | json_type.eqNullSafe("STRING")


def _with_typed_columns(
    df: DataFrame, raw_cols: list[Column], schema: StructType
) -> DataFrame:
    typed_df = df.withColumns(
        {
            field.name: _try_cast_strict(raw_col, field.dataType)
            for field, raw_col in zip(schema, raw_cols)
        }
    )
    cast_failures = (
        raw_col.isNotNull() & col(name).isNull()
        for name, raw_col in zip(schema.names, raw_cols)
    )
    return typed_df.withColumn("mistyped", reduce(or_, cast_failures))


def _try_cast_strict(raw_col: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        return raw_col
    return when(
        raw_col.rlike(TIME_PATTERN if data_type == TIMESTAMP else INTEGER_PATTERN),
        raw_col.try_cast(data_type),
    )


def _any_null(*names: str) -> Column:
    return reduce(or_, (col(name).isNull() for name in names))


def _with_rejection_reason(
    typed_df: DataFrame, reason: Column, passthrough_cols: list[str], schema: StructType
) -> DataFrame:
    event_cols = (
        when(col("reason").isNull(), col(name)).alias(name) for name in schema.names
    )
    return typed_df.withColumn("reason", reason).select(
        *passthrough_cols, *event_cols, "reason"
    )
