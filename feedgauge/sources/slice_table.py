"""The slice table: six engagement measures per day, dimension and dimension value."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from feedgauge.operators.calendar import distinct_days
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import (
    MEASURES,
    SLICE_KEY,
    SLICES_SCHEMA,
    SchemaMismatchError,
    check_schema,
)
from feedgauge.sources.snapshots import WRITES_FOLDER, Snapshot, SnapshotTable


def cast_measures(slices: DataFrame) -> DataFrame:
    """Cast the measures to 32-bit integers. Overflow fails the job regardless of ANSI mode."""

    def cast_to_int(name: str) -> Column:
        value = col(name)
        int_value = value.try_cast("int")
        error_message = format_string(
            f"{name} = %d exceeds the slice table's 32 bits", value
        )
        return when(
            int_value.isNull() & value.isNotNull(), raise_error(error_message)
        ).otherwise(int_value)

    return slices.withColumns({name: cast_to_int(name) for name in MEASURES})


class SliceTable:
    """A table partitioned by ``event_date``, optionally registered in the catalog as the view ``name``.

    Each write is one atomic commit, even across partitions. Jobs can write concurrently without lost updates.
    """

    def __init__(
        self, spark: SparkSession, location: str, name: str | None = None
    ) -> None:
        self._spark, self._name = spark, name
        self._table = SnapshotTable(spark, location, SLICES_SCHEMA, col("event_date"))
        self._folder = Folder(spark, self._table.location)

    def version(self) -> int:
        """Return the current table version, which is the number of commits."""
        return self._table.snapshot().version

    def create_if_absent(self) -> None:
        """Create an empty table, or validate the schema of an existing one.

        Existing plain Parquet data partitioned by ``event_date`` is copied into the first commit.
        """
        snapshot = self._table.snapshot()
        if snapshot.folders:
            latest_folder = snapshot.folders[max(snapshot.folders)][-1]
            check_schema(
                self._spark.read.parquet(
                    f"{self._folder.location}/{latest_folder}"
                ).schema,
                SLICES_SCHEMA,
                latest_folder,
            )
        elif not snapshot.version:
            self._take_over(snapshot)
        self._sync_catalog()

    def read(
        self, days: list[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the slices for ``days`` (default: all) as of ``version`` (default: latest)."""
        snapshot = self._table.snapshot(version)
        if not snapshot.version and (unversioned_df := self._plain()) is not None:
            return (
                unversioned_df
                if days is None
                else unversioned_df.where(col("event_date").isin(days))
            )
        return snapshot.read(days)

    def append(self, slices: DataFrame) -> None:
        """Append slices without checking for existing keys. Not idempotent: a retry creates duplicates."""
        self._table.snapshot().append(cast_measures(slices))
        self._sync_catalog()

    def replace_days(self, slices: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite the partitions present in ``slices``, and clear any others listed in ``days``.

        Raises ``WriteConflictError`` and commits nothing if another job concurrently modifies one of those partitions.
        """
        self._table.snapshot().replace(cast_measures(slices), days)
        self._sync_catalog()

    def replace_day(self, day: date, slices: DataFrame) -> None:
        """Overwrite the partition for ``day`` with ``slices``, clearing it if ``slices`` is empty."""
        self.replace_days(slices, [day])

    def upsert(self, slices: DataFrame) -> None:
        """Upsert slices on ``SLICE_KEY``, retrying on conflicts with concurrent writers."""
        updates_df = cast_measures(slices).select(*SLICES_SCHEMA.names).alias("changed")
        days = distinct_days(updates_df, "event_date")
        join_condition = [
            col(f"stored.{key}").eqNullSafe(col(f"changed.{key}")) for key in SLICE_KEY
        ]

        def merge(snapshot: Snapshot) -> Snapshot:
            unchanged_df = (
                snapshot.read(days)
                .alias("stored")
                .join(updates_df, join_condition, "left_anti")
            )
            return snapshot.replace(unchanged_df.unionByName(updates_df))

        self._table.update(merge)
        self._sync_catalog()

    def _plain(self) -> DataFrame | None:
        location = self._folder.location
        if not self._folder.partition_values("event_date"):
            return None
        unversioned_df = self._spark.read.option("basePath", location).parquet(
            f"{location}/event_date=*"
        )
        check_schema(unversioned_df.schema, SLICES_SCHEMA, location)
        return unversioned_df.select(*SLICES_SCHEMA.names)

    def _take_over(self, snapshot: Snapshot) -> None:
        if (unversioned_df := self._plain()) is not None:
            snapshot.replace(unversioned_df)
        elif self._folder.holds_data(besides=WRITES_FOLDER):
            raise SchemaMismatchError(
                f"{self._folder.location} holds data that is not partitioned by event_date"
            )
        else:
            self._folder.create()

    def _sync_catalog(self) -> None:
        """Point the catalog view at the latest version, repeating if another job commits concurrently."""
        synced_version = None
        while (
            self._name
            and (snapshot := self._table.snapshot()).version != synced_version
        ):
            if folders := ",".join(
                folder for folders in snapshot.folders.values() for folder in folders
            ):
                path_glob = f"{self._folder.qualified()}/{{{folders}}}".replace(
                    "`", "``"
                )
                query = f"SELECT {', '.join(SLICES_SCHEMA.names)} FROM parquet.`{path_glob}`"
            else:
                query = f"SELECT inline(CAST(NULL AS array<{SLICES_SCHEMA.simpleString()}>))"
            self._spark.sql(
                f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {query}",
                args={"name": self._name},
            )
            synced_version = snapshot.version


def create_slice_table(
    spark: SparkSession, location: str, name: str | None = None
) -> SliceTable:
    """Open the nine-column slice table at ``location``, creating it if it does not exist."""
    table = SliceTable(spark, location, name)
    table.create_if_absent()
    return table
