"""Bucketed user-day tables that can be joined without a shuffle."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedgauge.functions.clock import DateRange
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import check_schema, columns

# Spark skips the shuffle only if all join keys are bucket columns, and a bucket column cannot also be a partition
# column. The date is therefore stored twice; within a partition, a row's bucket depends only on its user. The stored
# names differ from the logical ones because Spark preserves bucketing through a union only for aliased columns.
BUCKET_KEYS = {"user_id": "bucketed_user", "event_date": "bucketed_day"}
DAY_PARTITION_COLUMN = "stored_day"


class UserDayTable:
    """A Parquet table partitioned by ``event_date`` and bucketed by ``user_id``.

    Spark keeps bucketing metadata only in its catalog, so the directory is registered as an external table. It must
    always be opened with the same ``buckets`` count that it was written with.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, buckets: int
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._buckets = buckets
        folder = Folder(spark, location)
        folder.create()
        self.name = f"user_days_{buckets}_{hashlib.sha256(folder.uri().encode()).hexdigest()[:24]}"
        storage_schema = columns(
            **{
                BUCKET_KEYS.get(field.name, field.name): field.dataType
                for field in schema
            }
        )
        bucket_cols = ", ".join(BUCKET_KEYS.values())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({storage_schema.toDDL()}, {DAY_PARTITION_COLUMN} date) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({DAY_PARTITION_COLUMN}) "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets:d} BUCKETS LOCATION :location",
            args={"location": folder.qualified()},
        )
        spark.catalog.recoverPartitions(self.name)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, writing one file per date and bucket."""
        check_schema(df.schema, self._schema, f"rows for {self.name}")
        repartitioned = df.repartition(self._buckets, *BUCKET_KEYS)
        repartitioned.select(
            *self._schema.names, col("event_date").alias(DAY_PARTITION_COLUMN)
        ).write.insertInto(self.name, True)

    def read(self, period: DateRange | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``period``, with one Spark partition per bucket."""
        df = self._spark.table(self.name)
        if period is not None:
            df = df.where(col(DAY_PARTITION_COLUMN).between(period.first, period.last))
        return df.drop(DAY_PARTITION_COLUMN).toDF(*self._schema.names)
