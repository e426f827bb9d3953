"""Deliver each outbox message to its chat once, even if the job that queued it was retried."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import event_day, timestamp_lit
from feedgauge.jobs.alerts import ALERT
from feedgauge.jobs.reports import FEED_REPORT
from feedgauge.operators.alerts import DASHBOARD_URL, alert_messages
from feedgauge.operators.replay import (
    point_in_time_alerts,
    point_in_time_reports,
    with_next_success,
)
from feedgauge.operators.reports import feed_report_text
from feedgauge.sources.ledger import DeliveryLedger
from feedgauge.sources.outbox import (
    DEFAULT_CHAT,
    TEXT_KEY,
    Outbox,
    message_id,
    recipient,
)
from feedgauge.sources.readers import scan_job_runs, scan_logs


def pending_texts(
    spark: SparkSession, outbox: str, ledger: str, now: datetime | None = None
) -> DataFrame:
    """Return undelivered messages, oldest first. If ``now`` is given, exclude messages with a later timestamp."""
    texts = DeliveryLedger(spark, ledger).pending(Outbox(spark, outbox).texts.read())
    return (texts.where(col("ts") <= timestamp_lit(now)) if now else texts).orderBy(
        "ts", "kind", "subject", "recipient"
    )


def confirm_deliveries(
    spark: SparkSession,
    outbox: str,
    ledger: str,
    message_ids: Sequence[str],
    now: datetime,
    run_id: int | None = None,
) -> DataFrame:
    """Mark the given messages as delivered and return their ledger entries. IDs not in the outbox are ignored."""
    is_requested = col("message_id").isin(list(message_ids))
    delivery_cols = {
        "delivered_at": timestamp_lit(now),
        "delivered_by": lit(run_id).cast("long"),
    }
    delivery_ledger = DeliveryLedger(spark, ledger)
    delivery_ledger.record(
        Outbox(spark, outbox)
        .texts.read()
        .where(is_requested)
        .withColumns(delivery_cols)
    )
    return delivery_ledger.read().where(is_requested)


def deliver_pending(
    spark: SparkSession,
    outbox: str,
    ledger: str,
    send: Callable[[Row], None],
    now: datetime,
    run_id: int | None = None,
) -> DataFrame:
    """Call ``send`` to post each pending message to its chat, and return the new ledger entries.

    If ``send`` raises, messages already sent are recorded and the rest stay pending. Messages are resent only if the
    process dies before recording them, so pass ``message_id`` as the idempotency key if the chat API supports one.
    """
    sent_ids = []
    try:
        for text in pending_texts(spark, outbox, ledger, now).toLocalIterator():
            send(text)
            sent_ids.append(text.message_id)
    finally:
        entries = confirm_deliveries(spark, outbox, ledger, sent_ids, now, run_id)
    return entries


def replay_deliveries(
    spark: SparkSession,
    job_runs: str,
    feed: str,
    messages: str,
    outbox: str,
    ledger: str,
    fallback_chat: str = DEFAULT_CHAT,
    dashboard: str = DASHBOARD_URL,
) -> DataFrame:
    """Backfill the outbox and the ledger from the scheduler's history of feed reports and alert polls.

    Every attempt enqueues its messages regardless of outcome, and the earliest sets a message's ``value`` and body.
    The job's next successful run, which may be that same attempt, delivers it. Returns one row per message, with a
    null ``delivered_by`` while it is pending. The job is idempotent: a rerun adds only missing rows.
    """
    attempts = scan_job_runs(spark, job_runs)
    logs = scan_logs(spark, feed, messages)
    alert_runs, report_runs = (
        attempts.where(col("job") == job) for job in ("alerts", FEED_REPORT)
    )
    alert_texts = alert_messages(
        point_in_time_alerts(alert_runs, *logs), dashboard
    ).select(
        "run_id",
        lit(ALERT).alias("kind"),
        col("metric").alias("subject"),
        "ts",
        "value",
        "message",
    )
    report_texts = point_in_time_reports(report_runs, logs[0]).select(
        "run_id",
        lit(FEED_REPORT),
        lit(FEED_REPORT),
        "due_at",
        col("users").cast("double"),
        feed_report_text(),
    )
    first_attempt = F.min(
        struct(
            "started_at", "run_id", "value", "message", "delivered_at", "delivered_by"
        )
    )
    texts = checkpoint(
        alert_texts.union(report_texts)
        .join(with_next_success(attempts, "delivered_at", "delivered_by"), "run_id")
        .withColumn("recipient", recipient(col("chat"), fallback_chat))
        .groupBy(*TEXT_KEY)
        .agg(first_attempt.alias("first"), count("*").alias("times_queued"))
        .select(*TEXT_KEY, message_id().alias("message_id"), "times_queued", "first.*")
    )
    delivery_ledger = DeliveryLedger(spark, ledger)
    Outbox(spark, outbox).add_texts(event_day("ts"), texts)
    delivery_ledger.record(texts.where(col("delivered_by").isNotNull()))
    delivery_status = texts.drop("delivered_by").join(
        delivery_ledger.read().drop("ts"), "message_id", "left"
    )
    queued_by = col("run_id").alias("queued_by")
    return delivery_status.select(
        *TEXT_KEY[1:], "message_id", "value", queued_by, "times_queued", "delivered_by"
    )
