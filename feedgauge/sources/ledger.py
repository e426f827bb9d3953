"""Delivery tracking for outbox messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, trunc

from feedgauge.functions.clock import event_day
from feedgauge.sources.schemas import BIGINT, STRING, TIMESTAMP, columns
from feedgauge.sources.snapshots import Snapshot, SnapshotTable

DELIVERIES_SCHEMA = columns(
    message_id=STRING, ts=TIMESTAMP, delivered_at=TIMESTAMP, delivered_by=BIGINT
)


class DeliveryLedger:
    """One row per delivered ``message_id`` with its delivery time and run, partitioned by the month of ``ts``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._month = trunc(event_day("ts"), "month")
        self._table = SnapshotTable(spark, location, DELIVERIES_SCHEMA, self._month)

    def read(self) -> DataFrame:
        return self._table.snapshot().read()

    def pending(self, messages: DataFrame) -> DataFrame:
        """Return the undelivered outbox ``messages``, deduplicated by ``message_id``."""
        messages_with_id = messages.where(col("message_id").isNotNull())
        return messages_with_id.join(
            self.read(), "message_id", "left_anti"
        ).dropDuplicates(["message_id"])

    def record(self, deliveries: DataFrame) -> None:
        """Record deliveries idempotently, keeping each message's first entry despite duplicates or concurrent writes."""
        first_delivery = F.min(struct("delivered_at", "delivered_by")).alias("first")
        deduplicated = (
            deliveries.groupBy("message_id", "ts")
            .agg(first_delivery)
            .select("message_id", "ts", "first.*")
        )
        months = deduplicated.agg(collect_set(self._month)).first()[0]

        def insert_new_deliveries(snapshot: Snapshot) -> Snapshot:
            new_deliveries = deduplicated.join(
                snapshot.read(months), "message_id", "left_anti"
            )
            changed_months = new_deliveries.agg(collect_set(self._month)).first()[0]
            return (
                snapshot.replace(
                    snapshot.read(changed_months).unionByName(new_deliveries)
                )
                if changed_months
                else snapshot
            )

        self._table.update(insert_new_deliveries)
