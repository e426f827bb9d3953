"""Partitioned Parquet tables with idempotent partition overwrites."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import check_schema


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters. Unlike ``createDataFrame``, this starts no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = (struct(*map(lit, row)).cast(schema) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


class PartitionedTable:
    """A table of aggregates, written with one file per partition."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, *partition_by: str
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def partitions(self) -> list[str]:
        """List the existing values of the first partition column as strings."""
        return Folder(self.spark, self.location).partition_values(self.partition_by[0])

    def folder_of(self, value: object) -> str:
        """Return the directory path for a value of the first partition column."""
        return f"{self.location}/{self.partition_by[0]}={value}"

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not Folder(self.spark, self.location).exists():
            return create_empty_df(self.spark, self.schema)
        return self._load([self.location])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the rows for the given values of the first partition column, without listing other partitions."""
        paths = [
            path
            for path in sorted(set(map(self.folder_of, values)))
            if Folder(self.spark, path).exists()
        ]
        return self._load(paths) if paths else create_empty_df(self.spark, self.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark stages the files and commits them once every task has succeeded, so a failed write changes
        nothing and retries are idempotent.
        """
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.location)

    def append(self, df: DataFrame) -> None:
        """Append rows. Unlike ``replace_partitions``, this is not idempotent: a retry creates duplicates."""
        self._writer(df).mode("append").save(self.location)

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        check_schema(df.schema, self.schema, f"rows for {self.location}")
        output_df = self._arrange(df.select(*self.schema.names))
        return output_df.write.format("parquet").partitionBy(*self.partition_by)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *self.partition_by
        )


class LandingTable(PartitionedTable):
    """A table written in arrival order. Each task spans only a few days, so no shuffle is needed."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df


class EventTable(PartitionedTable):
    """A table that grows with log volume. Adaptive query execution splits each partition into evenly sized files."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)
