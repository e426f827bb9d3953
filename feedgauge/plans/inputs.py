"""Inputs for the named queries: source tables, date ranges and experiment arms.

To use other dates or arms, pass them as arguments to the query's underlying job or operator.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.clock import DateRange
from feedgauge.sources import readers

RUN_DATE = date(2022, 11, 15)
ALERT_RUN_TIME = datetime(2022, 11, 15, 20, 7)
REPORT_WEEK = DateRange(date(2022, 11, 8), date(2022, 11, 14))
INITIAL_LOAD_CUTOFF = datetime(2022, 11, 9)
ON_CALL_CHAT = "chat-duty"

UNTREATED_WEEK = DateRange(date(2022, 10, 26), date(2022, 11, 1))
AA_TEST_ARMS = (2, 3)

TEST_WEEK = DateRange(date(2022, 11, 2), date(2022, 11, 8))
POST_PERIOD_WEEK = TEST_WEEK.shifted(TEST_WEEK.days)

# Control arm first, treatment arm second.
MAIN_PAIR = (1, 2)
TESTED_PAIRS = (MAIN_PAIR, (0, 3))
TESTED_ARMS = (0, 1, 2, 3)


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each table as ``NAME.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    @property
    def feed_path(self) -> str:
        return self.path("feed_actions")

    @property
    def messages_path(self) -> str:
        return self.path("message_actions")

    @property
    def log_paths(self) -> tuple[str, str]:
        return self.feed_path, self.messages_path

    def feed(self) -> DataFrame:
        return readers.scan_feed_actions(self.spark, self.feed_path)

    def messages(self) -> DataFrame:
        return readers.scan_message_actions(self.spark, self.messages_path)

    def logs(self) -> tuple[DataFrame, DataFrame]:
        return readers.scan_logs(self.spark, *self.log_paths)

    def experiments(self) -> DataFrame:
        return readers.scan_experiments(self.spark, self.path("experiments"))

    def job_runs(self) -> DataFrame:
        return readers.scan_job_runs(self.spark, self.path("job_runs"))

    def stored_slices(self) -> DataFrame:
        return readers.scan_slices(self.spark, self.path("stored_slices"))
