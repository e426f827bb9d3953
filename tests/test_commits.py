"""Tests for atomic updates to commit logs and snapshot tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql.functions import col

from feedgauge.sources.commits import CommitLog, WriteConflictError
from feedgauge.sources.schemas import BIGINT, columns
from feedgauge.sources.snapshots import SnapshotTable
from tests.support import sorted_tuples


def test_concurrent_writers_get_unique_commit_numbers(spark, tmp_path):
    log = CommitLog(spark, f"{tmp_path}/the log")

    def append_with_retry(writer_id):
        while True:
            with suppress(WriteConflictError):
                base_commit = log.latest()
                return log.append(
                    {"seen": [*base_commit.record.get("seen", []), writer_id]},
                    base_commit,
                ).number

    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(append_with_retry, range(12))) == list(range(1, 13))
    assert sorted(log.latest().record["seen"]) == list(range(12))


def test_commit_records_superseded_folders_and_rejects_stale_note_update(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), columns(id=BIGINT), col("id") % 3)
    first = table.snapshot().replace(spark.range(6), note="first")
    second = first.replace(spark.range(6, 7), partitions=[1])
    assert (sorted_tuples(second.read()), second.note) == ([(2,), (5,), (6,)], "first")
    assert second.commit.record["superseded"] == [
        *first.folders["0"],
        *first.folders["1"],
    ]
    third = second.replace(spark.range(0), note="third")
    with pytest.raises(WriteConflictError):
        second.replace(spark.range(8, 9), note="based on the first note")
    assert third.append(spark.range(0)) == table.snapshot() == third
