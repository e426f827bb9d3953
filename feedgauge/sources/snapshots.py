"""Versioned Parquet tables with atomic multi-partition commits.

Each write is staged in its own directory, and a commit then records which directories make up each partition. Readers
never see a partial write, even if the writer fails. Files are never overwritten or deleted: each commit lists its
``superseded`` directories so that the storage layer can clean them up.

Writers use optimistic concurrency control instead of locks. A writer that finds a newer commit rebases onto it if the
two modified different partitions, and raises ``WriteConflictError`` otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedgauge.sources.commits import Commit, CommitLog, WriteConflictError
from feedgauge.sources.schemas import STRING, columns
from feedgauge.sources.tables import PartitionedTable, create_empty_df

COMMITS_FOLDER = "_commits"
WRITES_FOLDER = "writes"
PARTITION_COLUMN = "part"

# An attempt conflicts only when another writer has committed, so up to this many concurrent writers all succeed.
MAX_UPDATE_ATTEMPTS = 10

# Maps each partition value, as a string, to its data directories.
PartitionFolders = dict[str, list[str]]


class SnapshotTable:
    """A versioned table partitioned by the numeric or date expression ``partition_expr``, written using ``layout``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_expr: Column | int = 0,
        layout: type[PartitionedTable] = PartitionedTable,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.commits = CommitLog(spark, f"{self.location}/{COMMITS_FOLDER}")
        self._partition = partition_expr
        self._layout = layout

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest)."""
        return Snapshot(
            self, self.commits.latest() if version is None else self.commits.at(version)
        )

    def update(self, transaction: Callable[[Snapshot], Snapshot]) -> Snapshot:
        """Run a read-modify-write transaction, retrying from the latest snapshot on a write conflict."""
        for _ in range(MAX_UPDATE_ATTEMPTS - 1):
            with suppress(WriteConflictError):
                return transaction(self.snapshot())
        return transaction(self.snapshot())

    def load(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data directories, regardless of which versions they belong to."""
        paths = [f"{self.location}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def stage(self, df: DataFrame) -> PartitionFolders:
        """Write ``df`` to a staging directory that is invisible to readers until committed."""
        folder = f"{WRITES_FOLDER}/{uuid.uuid4().hex}"
        staging_table = self._layout(
            self.spark,
            f"{self.location}/{folder}",
            columns(self.schema, **{PARTITION_COLUMN: STRING}),
            PARTITION_COLUMN,
        )
        staging_table.append(
            df.withColumn(PARTITION_COLUMN, lit(self._partition).cast("string"))
        )
        return {
            value: [f"{folder}/{PARTITION_COLUMN}={value}"]
            for value in staging_table.partitions()
        }


@dataclass(frozen=True)
class Snapshot:
    """An immutable table version that stays readable after later writes. Each write returns the new snapshot."""

    table: SnapshotTable
    commit: Commit

    @property
    def version(self) -> int:
        return self.commit.number

    @property
    def folders(self) -> PartitionFolders:
        return self.commit.record.get("folders", {})

    @property
    def note(self) -> str | None:
        """Writer-supplied metadata, committed atomically with the data."""
        return self.commit.record.get("note")

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        partition_values = (
            self.folders if partitions is None else set(map(str, partitions))
        )
        return self.table.load(
            folder
            for value in sorted(partition_values)
            for folder in self.folders.get(value, ())
        )

    def append(self, df: DataFrame) -> Snapshot:
        """Append rows. An append never fails with a write conflict."""
        return self._commit(self.table.stage(df), replaced=set(), note=None)

    def replace(
        self, df: DataFrame, partitions: Iterable[object] = (), note: str | None = None
    ) -> Snapshot:
        """Overwrite the partitions present in ``df``, and clear any others listed in ``partitions``.

        Raises ``WriteConflictError`` if any of those partitions has changed since this version, or if ``note`` is
        given and the stored note has changed.
        """
        added = self.table.stage(df)
        return self._commit(added, {*added, *map(str, partitions)}, note)

    def _commit(
        self, added: PartitionFolders, replaced: set[str], note: str | None
    ) -> Snapshot:
        superseded = [
            folder
            for value in sorted(replaced)
            for folder in self.folders.get(value, ())
        ]
        while True:
            latest = self.table.snapshot()
            conflicts = sorted(
                value
                for value in replaced
                if latest.folders.get(value) != self.folders.get(value)
            )
            if conflicts or (note and latest.note != self.note):
                raise WriteConflictError(
                    f"{self.table.location} has changed since version {self.version}: {conflicts}"
                )
            if not (added or superseded or note):
                return latest
            retained = {
                value: folders
                for value, folders in latest.folders.items()
                if value not in replaced
            }
            folders = retained | {
                value: [*retained.get(value, ()), *staged]
                for value, staged in added.items()
            }
            record = {
                "folders": folders,
                "superseded": superseded,
                "note": note or latest.note,
            }
            with suppress(WriteConflictError):
                return Snapshot(
                    self.table, self.table.commits.append(record, after=latest.commit)
                )
