"""Input schema definitions and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a source or has the wrong data type."""


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``column_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise ``SchemaMismatchError`` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString() if field.name in actual_types else 'missing'}, "
        f"expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source}: {'; '.join(mismatches)}")


# The logs have no event ID: the event columns form its natural key, and each log row is one delivery of an event.
FEED_EVENT_SCHEMA = columns(
    user_id=BIGINT,
    time=TIMESTAMP,
    action=STRING,
    os=STRING,
    gender=INT,
    age=INT,
    exp_group=INT,
    post_id=BIGINT,
)
MESSAGE_EVENT_SCHEMA = columns(
    user_id=BIGINT, receiver_id=BIGINT, time=TIMESTAMP, os=STRING, gender=INT, age=INT
)
FEED_LOG_SCHEMA = columns(FEED_EVENT_SCHEMA, received_at=TIMESTAMP)
MESSAGE_LOG_SCHEMA = columns(MESSAGE_EVENT_SCHEMA, received_at=TIMESTAMP)

# Partition column for logs partitioned by the date of ``time``.
LOG_DATE = "log_date"

EXPORT_LINES_SCHEMA = columns(line_id=BIGINT, line=STRING)

SLICE_KEY = ("event_date", "dimension", "dimension_value")
MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
SLICES_SCHEMA = columns(
    event_date=DATE,
    dimension=STRING,
    dimension_value=STRING,
    **dict.fromkeys(MEASURES, INT),
)

EXPERIMENTS_SCHEMA = columns(
    experiment_id=BIGINT,
    title=STRING,
    first_date=DATE,
    last_date=DATE,
    control_arm=INT,
    treatment_arm=INT,
)
JOB_RUNS_SCHEMA = columns(
    run_id=BIGINT,
    job=STRING,
    due_at=TIMESTAMP,
    attempt=INT,
    started_at=TIMESTAMP,
    outcome=STRING,
    chat=STRING,
)
