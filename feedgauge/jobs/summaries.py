"""Jobs that maintain summary tables, so downstream queries do not have to rescan the logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from feedgauge.cluster import (
    ShuffleStats,
    Spill,
    can_broadcast,
    with_isolated_session,
    setting,
)
from feedgauge.functions.clock import DateRange
from feedgauge.operators.approximate import audience_sketches
from feedgauge.operators.calendar import distinct_days
from feedgauge.operators.events import activity_rows
from feedgauge.operators.filters import filter_date_range
from feedgauge.operators.profiles import (
    daily_runs,
    profile_observations,
    profile_versions,
    deduplicate_skewed_observations,
)
from feedgauge.operators.units import merge_unit_totals, to_unit_totals
from feedgauge.sources.readers import scan_logs
from feedgauge.sources.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    FEED_LOG_SCHEMA,
    INT,
    MESSAGE_LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
)
from feedgauge.sources.tables import LandingTable, PartitionedTable
from feedgauge.sources.versions import (
    IncrementalMergeTable,
    open_user_bucketed_table,
    user_bucket,
)

UNIT_TOTALS_SCHEMA = columns(
    exp_group=INT,
    user_id=BIGINT,
    views=BIGINT,
    likes=BIGINT,
    ctr=DOUBLE,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
)
AUDIENCE_SKETCHES_SCHEMA = columns(date=DATE, service=STRING, sketch=BINARY)
PROFILE_VERSIONS_SCHEMA = columns(
    user_id=BIGINT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    os=STRING,
    gender=INT,
    age=INT,
)
PROFILE_RUNS_SCHEMA = columns(PROFILE_VERSIONS_SCHEMA, opens_day=BOOLEAN, date=DATE)
PROFILE_OBSERVATIONS_SCHEMA = columns(
    user_id=BIGINT, time=TIMESTAMP, os=STRING, gender=INT, age=INT, date=DATE
)

# A task writes observations to this many date partitions concurrently, and sorts only the remaining rows by date.
# The setting must not leak to other writes: one planned with it skips its sort, and fails if executed without it.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_PARTITIONS = 32


def merge_user_totals(
    spark: SparkSession, feed: str, table: str, received_before: datetime | None = None
) -> DataFrame:
    """Incrementally merge new feed rows into the unit totals table.

    Only files that are not fully merged are read, and only the affected user buckets are rewritten. Rows received at
    or after ``received_before`` are deferred to a later merge. Files may arrive in any order, and replays are idempotent.
    """

    def aggregate_batch(new_events: DataFrame) -> DataFrame:
        return merge_unit_totals(to_unit_totals(new_events))

    def merge_batch(
        existing: DataFrame, batch: Spill, buckets: list[int], new_logs: list[DataFrame]
    ) -> DataFrame:
        return merge_unit_totals(existing.unionByName(batch.rows))

    return IncrementalMergeTable(spark, table, UNIT_TOTALS_SCHEMA).merge(
        {feed: FEED_LOG_SCHEMA}, aggregate_batch, merge_batch, received_before
    )


def _recompute_keys(
    existing: DataFrame,
    recompute: Callable[..., DataFrame],
    source: DataFrame,
    keys: DataFrame,
) -> DataFrame:
    """Return ``existing`` with the rows for ``keys`` recomputed from ``source``. ``keys`` must be small enough to broadcast."""
    broadcast_keys = broadcast(keys)
    unchanged = existing.join(broadcast_keys, keys.columns, "left_anti")
    return unchanged.unionByName(
        recompute(source.join(broadcast_keys, keys.columns, "left_semi"))
    )


def merge_profile_history(
    spark: SparkSession,
    feed: str,
    messages: str,
    table: str,
    received_before: datetime | None = None,
) -> DataFrame:
    """Merge new events into the SCD Type 2 history of each user's OS, gender and age.

    Batching works as in ``merge-totals``. A late-arriving row can split or merge versions, so all profile observations
    are retained, partitioned by date. Each batch recomputes the runs of its user-days and the versions of those users.
    If it has too many user-days to broadcast, it recomputes its dates for all users in its buckets, avoiding the join.
    """
    observations_table = LandingTable(
        spark, f"{table}/sightings", PROFILE_OBSERVATIONS_SCHEMA, "date"
    )
    runs_table = open_user_bucketed_table(spark, f"{table}/runs", PROFILE_RUNS_SCHEMA)

    def aggregate_batch(*new_logs: DataFrame) -> DataFrame:
        return (
            profile_observations(activity_rows(*new_logs))
            .groupBy("user_id", "date")
            .count()
        )

    def merge_batch(
        existing: DataFrame,
        user_days: Spill,
        buckets: list[int],
        new_logs: list[DataFrame],
    ) -> DataFrame:
        days = distinct_days(user_days.rows, "date")
        stats = ShuffleStats(user_days.rows, "user_id", "date", weight="count")
        compute_runs = partial(
            daily_runs,
            at_most=observations_table.read_partitions(days).count() + stats.count,
        )
        new_observations = with_isolated_session(
            deduplicate_skewed_observations(activity_rows(*new_logs), stats)
        )
        # Retrying an interrupted merge may append duplicate observations, which do not affect the result.
        with setting(
            new_observations.sparkSession, MAX_FILE_WRITERS_KEY, MAX_OPEN_PARTITIONS
        ):
            observations_table.append(new_observations)

        snapshot = runs_table.snapshot()
        existing_runs = snapshot.read(buckets)
        observations = observations_table.read_partitions(days)
        if can_broadcast(user_days.count):
            new_snapshot = snapshot.replace(
                _recompute_keys(
                    existing_runs,
                    compute_runs,
                    observations,
                    user_days.rows.select("user_id", "date"),
                )
            )
            return _recompute_keys(
                existing,
                profile_versions,
                new_snapshot.read(buckets),
                user_days.rows.select("user_id").distinct(),
            )
        recomputed_runs = compute_runs(observations.where(user_bucket().isin(buckets)))
        new_snapshot = snapshot.replace(
            existing_runs.where(~col("date").isin(days)).unionByName(recomputed_runs)
        )
        return profile_versions(new_snapshot.read(buckets))

    log_schemas = {feed: FEED_LOG_SCHEMA, messages: MESSAGE_LOG_SCHEMA}
    return IncrementalMergeTable(spark, table, PROFILE_VERSIONS_SCHEMA).merge(
        log_schemas, aggregate_batch, merge_batch, received_before
    )


def store_audience_sketches(
    spark: SparkSession,
    feed: str,
    messages: str,
    table: str,
    period: DateRange | None = None,
) -> DataFrame:
    """Write a distinct-user sketch per day and log, optionally limited to ``period``, and return the full table."""
    logs = (filter_date_range(log, period) for log in scan_logs(spark, feed, messages))
    sketches = PartitionedTable(spark, table, AUDIENCE_SKETCHES_SCHEMA, "date")
    sketches.replace_partitions(audience_sketches(*logs))
    return sketches.read()
