"""An atomic commit log for jobs that may fail at any point or run concurrently."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from feedgauge.sources.folders import Folder, ScratchFolder

RECORD_FILE = "record.json"


class WriteConflictError(RuntimeError):
    """A concurrent writer changed the state this write was based on. No part of this write was committed."""


class Commit(NamedTuple):
    """A record and its sequence number in the log. Number 0 represents an empty log."""

    number: int
    record: dict[str, Any]


class CommitLog:
    """A log of sequentially numbered JSON records. When writers race for the same number, exactly one succeeds.

    Each record is staged in a hidden directory, which is then renamed to its commit number. Like Spark's streaming
    checkpoints, this requires a file system with atomic directory renames. A rename never overwrites an existing commit.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self.location = spark, location

    def latest(self) -> Commit:
        name = Folder(self._spark, self.location).last_matching("[0-9]*")
        return self.at(int(name)) if name else Commit(0, {})

    def at(self, number: int) -> Commit:
        return Commit(number, json.loads(self._folder(number).get(RECORD_FILE)))

    def append(self, record: dict[str, Any], after: Commit) -> Commit:
        """Commit ``record`` as the successor of ``after``, or raise ``WriteConflictError`` if one already exists."""
        staging_dir = ScratchFolder(self._spark, self.location, "_staged")
        number = after.number + 1
        staging_dir.put(
            RECORD_FILE, json.dumps(record | {"writer": staging_dir.name}).encode()
        )
        staging_dir.rename(self._folder(number))
        if (commit := self.at(number)).record["writer"] != staging_dir.name:
            raise WriteConflictError(
                f"another writer has made commit {number} of {self.location}"
            )
        return commit

    def _folder(self, number: int) -> Folder:
        return Folder(self._spark, f"{self.location}/{number:012}")
