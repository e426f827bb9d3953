"""Outbox tables for text messages and chart data awaiting delivery to a chat by an external service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, sha2, translate, when

from feedgauge.sources.schemas import DOUBLE, STRING, TIMESTAMP, columns
from feedgauge.sources.tables import PartitionedTable

DEFAULT_CHAT = "chat-default"

# Deduplication key for text messages. The run and the message body do not affect a message's identity.
TEXT_KEY = ("kind", "subject", "ts", "recipient")

TEXTS_SCHEMA = columns(
    kind=STRING,
    run=STRING,
    recipient=STRING,
    message=STRING,
    subject=STRING,
    ts=TIMESTAMP,
    message_id=STRING,
)
CHART_POINTS_SCHEMA = columns(
    kind=STRING, run=STRING, chart=STRING, series=STRING, ts=TIMESTAMP, value=DOUBLE
)


def recipient(chat: Column | str | None, default: str = DEFAULT_CHAT) -> Column:
    """Return ``chat``, falling back to ``default`` if it is null or empty."""
    chat_col = lit(chat).cast("string")
    return when(chat_col != "", chat_col).otherwise(default)


def format_run_label(run: Column) -> Column:
    """Format a date or timestamp as a path-safe string that sorts chronologically."""
    return translate(run.cast("string"), " :-", "T")


def message_id() -> Column:
    """Return a deterministic message ID by hashing the ``TEXT_KEY`` columns."""
    return sha2(concat_ws("\n", *TEXT_KEY), 256)


class Outbox:
    """The ``texts`` and ``charts`` tables, partitioned by message kind and run.

    Rewriting a run overwrites its partition, so a retried job leaves one copy of each message, with the same ID.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.texts = PartitionedTable(
            spark, f"{location}/texts", TEXTS_SCHEMA, "kind", "run"
        )
        self.charts = PartitionedTable(
            spark, f"{location}/charts", CHART_POINTS_SCHEMA, "kind", "run"
        )

    def write_texts(
        self,
        kind: str,
        run: Column,
        texts: DataFrame,
        subject: Column | None = None,
        ts: Column | None = None,
    ) -> None:
        """Write each row's ``recipient`` and ``message``, overwriting the run's partition.

        ``subject`` and ``ts`` are the message's topic and event time. They default to ``kind`` and ``run``.
        """
        key_columns = {
            "kind": lit(kind),
            "subject": lit(kind) if subject is None else subject,
            "ts": (run if ts is None else ts).cast(TIMESTAMP),
        }
        keyed_df = texts.withColumn("run", format_run_label(run)).withColumns(
            key_columns
        )
        self.texts.replace_partitions(keyed_df.withColumn("message_id", message_id()))

    def add_texts(self, run: Column, texts: DataFrame) -> None:
        """Append messages whose ``TEXT_KEY`` is not yet stored in any run. Input keys must be distinct."""
        keyed_df = texts.withColumns(
            {"run": format_run_label(run), "message_id": message_id()}
        )
        self.texts.append(keyed_df.join(self.texts.read(), "message_id", "left_anti"))

    def write_charts(self, kind: str, run: Column, points: DataFrame) -> None:
        """Write ``chart``, ``series``, ``ts`` and ``value``. Call this first so no text is sent without its charts."""
        self.charts.replace_partitions(
            points.withColumns({"kind": lit(kind), "run": format_run_label(run)})
        )
