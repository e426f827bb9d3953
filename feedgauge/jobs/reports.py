"""Daily feed and app reports. Each writes its charts and then its text to the outbox, keyed by due time."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.cluster import checkpoint, checkpoint_summary
from feedgauge.functions.clock import timestamp_lit
from feedgauge.operators import reports
from feedgauge.operators.activity import FEED_KPIS, daily_feed_kpis
from feedgauge.operators.filters import filter_trailing_days
from feedgauge.operators.replay import replay_feed_reports
from feedgauge.sources.outbox import DEFAULT_CHAT, Outbox, recipient
from feedgauge.sources.readers import scan_feed_actions, scan_job_runs, scan_logs

FEED_REPORT = "feed_report"
APP_REPORT = "app_report"
REPORT_DUE_TIME = time(11)


def send_feed_report(
    spark: SparkSession,
    feed: str,
    outbox: str,
    run_date: date,
    chat: str | None = None,
    fallback_chat: str = DEFAULT_CHAT,
    due: time = REPORT_DUE_TIME,
    approximate: bool = False,
) -> DataFrame:
    """Report the latest daily feed KPIs and their trends over the seven days before the run date."""
    week_events = filter_trailing_days(scan_feed_actions(spark, feed), run_date)
    kpis = checkpoint_summary(daily_feed_kpis(week_events, approximate))
    summary = reports.feed_report_summary(kpis)
    trends = reports.kpi_trend_series(kpis)
    due_at = datetime.combine(run_date, due)
    recipient_col = recipient(chat, fallback_chat)
    return _enqueue_report(
        Outbox(spark, outbox), FEED_REPORT, due_at, recipient_col, summary, trends
    )


def send_app_report(
    spark: SparkSession,
    feed: str,
    messages: str,
    outbox: str,
    run_date: date,
    chat: str | None = None,
    fallback_chat: str = DEFAULT_CHAT,
    due: time = REPORT_DUE_TIME,
) -> DataFrame:
    """Report the audience and activity of both services over the seven days before the run date."""
    overview = reports.Overview(
        *(
            filter_trailing_days(log, run_date)
            for log in scan_logs(spark, feed, messages)
        )
    )
    summary = checkpoint_summary(
        reports.app_report_summary(overview.audience(), overview.activity())
    )
    due_at = datetime.combine(run_date, due)
    recipient_col = recipient(chat, fallback_chat)
    return _enqueue_report(
        Outbox(spark, outbox),
        APP_REPORT,
        due_at,
        recipient_col,
        summary,
        overview.app_trend_series(),
    )


def _enqueue_report(
    outbox: Outbox,
    kind: str,
    due_at: datetime,
    recipient_col: Column,
    summary: DataFrame,
    trends: DataFrame,
) -> DataFrame:
    data_cols = [name for name in summary.columns if name != "message"]
    report = summary.select(*data_cols, recipient_col.alias("recipient"), "message")
    outbox.write_charts(
        kind,
        timestamp_lit(due_at),
        trends.withColumn("ts", col("date").cast("timestamp_ntz")),
    )
    outbox.write_texts(kind, timestamp_lit(due_at), report)
    return report


def rebuild_report_outbox(
    spark: SparkSession,
    job_runs: str,
    feed: str,
    outbox: str,
    fallback_chat: str = DEFAULT_CHAT,
) -> DataFrame:
    """Rebuild each past feed report from the log as of its run, overwriting the outbox text for that due time."""
    replayed_reports = checkpoint(
        replay_feed_reports(
            scan_job_runs(spark, job_runs), scan_feed_actions(spark, feed)
        ).select(
            "due_at",
            "run_id",
            recipient(col("chat"), fallback_chat).alias("recipient"),
            "date",
            *FEED_KPIS,
            reports.feed_report_text().alias("message"),
        )
    )
    Outbox(spark, outbox).write_texts(FEED_REPORT, col("due_at"), replayed_reports)
    return replayed_reports
