"""Shared helpers for building test data and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from itertools import count, pairwise
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.sources import schemas
from feedgauge.sources.commits import CommitLog
from feedgauge.sources.tables import PartitionedTable

TABLES = {
    "feed_actions": schemas.FEED_LOG_SCHEMA,
    "message_actions": schemas.MESSAGE_LOG_SCHEMA,
    "feed_export": schemas.EXPORT_LINES_SCHEMA,
    "message_export": schemas.EXPORT_LINES_SCHEMA,
    "stored_slices": schemas.SLICES_SCHEMA,
    "experiments": schemas.EXPERIMENTS_SCHEMA,
    "job_runs": schemas.JOB_RUNS_SCHEMA,
}
NOON = datetime(2022, 11, 14, 12)


def minutes(offset):
    return NOON + timedelta(minutes=offset)


def feed_row(user_id, action="view", time=NOON, **others):
    defaults = {
        "os": "iOS",
        "gender": 0,
        "age": 30,
        "exp_group": 1,
        "post_id": 1,
        "received_at": time or NOON,
    }
    return defaults | {"user_id": user_id, "action": action, "time": time} | others


def message_row(user_id, receiver_id, time=NOON, **others):
    defaults = {"os": "iOS", "gender": 0, "age": 30, "received_at": time or NOON}
    return (
        defaults
        | {"user_id": user_id, "receiver_id": receiver_id, "time": time}
        | others
    )


def arrow_table(rows, schema):
    """Build an Arrow table from rows given as dictionaries or tuples."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_feed_df(spark, rows):
    return make_df(spark, rows, schemas.FEED_LOG_SCHEMA)


def make_message_df(spark, rows):
    return make_df(spark, rows, schemas.MESSAGE_LOG_SCHEMA)


def make_units_df(spark, counts_by_arm):
    """Build a DataFrame of experiment units from each arm's (likes, views) pairs."""
    rows = [
        (arm, user_id, likes, views, likes / views if views else None)
        for arm, counts in counts_by_arm.items()
        for user_id, (likes, views) in enumerate(counts)
    ]
    bigint_columns = dict.fromkeys(("user_id", "likes", "views"), schemas.BIGINT)
    return make_df(
        spark,
        rows,
        schemas.columns(exp_group=schemas.INT, **bigint_columns, ctr=schemas.DOUBLE),
    )


def write_rows(path, rows, schema):
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    temp_path = Path(path).with_name(f".{Path(path).name}")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def write_dataset(folder, **tables):
    """Write all tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def log_paths(data_dir):
    return f"{data_dir}/feed_actions.parquet", f"{data_dir}/message_actions.parquet"


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def records(result):
    """Collect a DataFrame or Arrow table as a list of dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def sorted_tuples(result, *columns):
    """Return rows as tuples of ``columns`` (default: all), in a deterministic order robust to floating-point noise."""

    def sort_key(row):
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(row[name] for name in columns or row) for row in records(result)),
        key=sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _close(
                    *pair
                ), f"{records(actual.slice(i, 1))} != {records(expected.slice(i, 1))}"


def _close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def track_shuffled_rows(spark):
    """Return a context manager yielding a list that is filled on exit with each stage's shuffle write row count."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_scanned_rows(spark):
    """Return a context manager yielding a list that is filled on exit with each stage's file scan row count."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _track_stage_metric(spark, measure):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts += [
        measure(store.lastStageAttempt(stage_id))
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def failing_write(ordinal, after_writing):
    """Inject a job failure just before or after table write number ``ordinal`` (1-based)."""
    call_counter = count(1)

    def patch_write(cls, method_name):
        original_write = getattr(cls, method_name)

        def write_with_failure(*args, **kwargs):
            should_fail = next(call_counter) == ordinal
            result = (
                original_write(*args, **kwargs)
                if after_writing or not should_fail
                else None
            )
            if should_fail:
                raise RuntimeError("stopped on purpose")
            return result

        return patch.object(cls, method_name, write_with_failure)

    with patch_write(PartitionedTable, "replace_partitions"), patch_write(
        CommitLog, "append"
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def overtaken_by(rival):
    """Simulate a concurrent writer by running ``rival`` to completion just before the next commit."""
    original_append = CommitLog.append
    pending_writers = [rival]

    def append_after_concurrent_write(log, record, after):
        while pending_writers:
            pending_writers.pop()()
        return original_append(log, record, after)

    with patch.object(CommitLog, "append", append_after_concurrent_write):
        yield
    assert not pending_writers


@contextmanager
def unreadable(files):
    """Temporarily corrupt files, preserving sizes and modification times so that only a read detects it."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}

    def overwrite_files(transform):
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    overwrite_files(lambda content: b"?" * len(content))
    try:
        yield
    finally:
        overwrite_files(bytes)


class LandingZone:
    """Landing directories for the feed and message logs, plus an output directory for the job that reads them."""

    CUTS = (
        datetime.min,
        datetime(2022, 11, 5, 12),
        datetime(2022, 11, 15, 3, 20),
        datetime.max,
    )

    def __init__(self, folder):
        self.feed, self.messages, self.target = (
            str(folder / name) for name in ("feed", "messages", "target")
        )
        self._deliveries = 0

    def deliver(self, feed=(), messages=()):
        """Write one new file for each log and return both paths."""
        self._deliveries += 1
        files = [
            Path(log_dir, f"{self._deliveries:03}.parquet")
            for log_dir in (self.feed, self.messages)
        ]
        write_rows(files[0], feed, schemas.FEED_LOG_SCHEMA)
        write_rows(files[1], messages, schemas.MESSAGE_LOG_SCHEMA)
        return files

    def deliver_part(self, data_dir, start_time, end_time):
        logs = (
            read_rows(data_dir, table) for table in ("feed_actions", "message_actions")
        )
        return self.deliver(
            *(
                [row for row in log if start_time <= row["received_at"] < end_time]
                for log in logs
            )
        )

    def replay(self, data_dir, start_query, stops):
        """Replay the logs in three batches, restarting the query for each and injecting failures into the second.

        Each entry in ``stops`` is the write to fail after, counted per attempt. Retries do not rewrite committed state.
        """
        for batch_index, time_range in enumerate(pairwise(self.CUTS)):
            self.deliver_part(data_dir, *time_range)
            for write_ordinal in stops if batch_index == 1 else ():
                with failing_write(write_ordinal, after_writing=True):
                    start_query().awaitTermination()
            start_query().awaitTermination()
