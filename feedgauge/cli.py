"""Command-line interface with one subcommand per job. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.clock import DateRange
from feedgauge.jobs import (
    alerts,
    delivery,
    experiments,
    logs,
    reports,
    slices,
    summaries,
    user_days,
)
from feedgauge.operators.detectors import DetectorConfig
from feedgauge.plans.catalog import discover_queries
from feedgauge.sources.outbox import DEFAULT_CHAT
from feedgauge.streaming.alerts import start_alerts
from feedgauge.streaming.attribution import compact_likes, start_like_attribution
from feedgauge.streaming.buckets import missed_rows, start_bucket_metrics
from feedgauge.streaming.daily import start_daily_slices, start_feed_kpis
from feedgauge.streaming.dedup import compact_messages, start_message_dedup
from feedgauge.streaming.experiments import start_experiment_monitor
from feedgauge.streaming.revisions import start_bucket_revisions

QUERIES = discover_queries()


def run_query(spark: SparkSession, query: str, data: str) -> DataFrame:
    """Run a named query on a data directory."""
    return QUERIES[query](spark, data)


COMMANDS = {
    "load-slices": slices.load_daily_slices,
    "backfill-slices": slices.backfill_slices,
    "restate-slices": slices.restate_slices,
    "repair-slices": slices.repair_slice_table,
    "feed-report": reports.send_feed_report,
    "app-report": reports.send_app_report,
    "rebuild-outbox": reports.rebuild_report_outbox,
    "check-alerts": alerts.check_alerts,
    "correct-alerts": alerts.correct_alerts,
    "pending-texts": delivery.pending_texts,
    "confirm-deliveries": delivery.confirm_deliveries,
    "replay-deliveries": delivery.replay_deliveries,
    "aa-test": experiments.run_aa_test,
    "ab-test": experiments.run_ab_test,
    "linearized-test": experiments.run_linearized_test,
    "decide-rollouts": experiments.decide_rollouts,
    "load-feed-export": logs.load_feed_export,
    "load-message-export": logs.load_message_export,
    "audit-logs": logs.audit_logs,
    "map-zones": logs.map_zones,
    "store-by-day": logs.store_logs_by_day,
    "compact-feed": logs.compact_feed_log,
    "merge-totals": summaries.merge_user_totals,
    "merge-profiles": summaries.merge_profile_history,
    "store-sketches": summaries.store_audience_sketches,
    "store-user-days": user_days.store_user_days,
    "stream-buckets": start_bucket_metrics,
    "stream-alerts": start_alerts,
    "stream-revisions": start_bucket_revisions,
    "missed-rows": missed_rows,
    "stream-slices": start_daily_slices,
    "stream-kpis": start_feed_kpis,
    "stream-experiments": start_experiment_monitor,
    "stream-messages": start_message_dedup,
    "stream-likes": start_like_attribution,
    "compact-messages": compact_messages,
    "compact-likes": compact_likes,
    "query": run_query,
}


def period(text: str) -> DateRange:
    first, last = text.split("..")
    return DateRange(date.fromisoformat(first), date.fromisoformat(last))


def arm_pair(text: str) -> tuple[int, int]:
    control, treatment = text.split(",")
    return int(control), int(treatment)


def tuning(text: str) -> DetectorConfig:
    multiplier, window_length = text.split(",")
    return DetectorConfig(float(multiplier), int(window_length))


# Argparse settings and help text for each job parameter.
OPTIONS = {
    "feed": {
        "help": "the feed log: a Parquet path or, for a batch job, a catalog table"
    },
    "messages": {"help": "the message log, likewise"},
    "experiments": {"help": "the experiment registry"},
    "job_runs": {"help": "the scheduler's history of attempts"},
    "source": {"help": "the table to read"},
    "export": {"help": "the folder in which export files land"},
    "text": {"action": "store_true", "help": "the files are plain text, not Parquet"},
    "data": {"help": "a folder that holds each table as NAME.parquet"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "table": {"help": "the folder of the table to write"},
    "name": {"help": "also keep a view of the table in the catalog under this name"},
    "target": {"help": "the folder for everything that the job writes"},
    "output": {"help": "the folder for the histograms"},
    "outbox": {"help": "the folder of the outbox"},
    "ledger": {"help": "the folder of the record of delivered texts"},
    "message_ids": {
        "nargs": "+",
        "metavar": "ID",
        "help": "the texts that have been delivered",
    },
    "run_id": {"type": int, "help": "the scheduler's number for this attempt"},
    "state": {"help": "a folder in which buckets are kept from one poll to the next"},
    "buckets": {
        "type": int,
        "help": "how many buckets new tables get; the number of cores if unset",
    },
    "chat": {"help": "who gets the texts, if not the fallback chat"},
    "fallback_chat": {
        "help": f"who gets the texts for which no chat is given; {DEFAULT_CHAT} if unset"
    },
    "due": {
        "type": time.fromisoformat,
        "metavar": "HH:MM",
        "help": "when the report is scheduled; 11:00 if unset",
    },
    "approximate": {
        "action": "store_true",
        "help": "estimate the distinct counts from sketches",
    },
    "dashboard": {"metavar": "URL", "help": "the link to put into alerts"},
    "run_date": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the day to take for today",
    },
    "now": {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DDTHH:MM",
        "help": "the clock of this run",
    },
    "received_before": {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DDTHH:MM",
        "help": "the batch's end",
    },
    "period": {
        "type": period,
        "metavar": "FIRST..LAST",
        "help": "the days to read, both ends included",
    },
    "days_per_commit": {
        "type": int,
        "help": "how many days to compute and commit at a time",
    },
    "arms": {
        "type": arm_pair,
        "metavar": "CONTROL,TREATMENT",
        "help": "the two arms to compare",
    },
    "pairs": {
        "type": arm_pair,
        "metavar": "CONTROL,TREATMENT",
        "nargs": "+",
        "help": "the pairs to compare",
    },
    "sample_size": {"type": int, "help": "users per arm and replicate"},
    "replicates": {"type": int, "help": "how often to resample"},
    "seed": {"type": int, "help": "the same seed gives the same draws"},
    "tuning": {
        "type": tuning,
        "metavar": "MULTIPLIER,LENGTH",
        "help": "the detectors' reach and window; 3,5 if unset",
    },
    "interval": {"help": "keep running and trigger this often, such as '5 minutes'"},
    "files_per_batch": {
        "type": int,
        "help": "the most files of a log that one micro-batch takes",
    },
    "lateness": {
        "type": int,
        "metavar": "MINUTES",
        "help": "how long after its end a bucket closes",
    },
    "landing_delay": {
        "help": "how far out of order files may land, such as '2 minutes'"
    },
    "wait_for_both": {
        "action": "store_true",
        "help": "close no bucket until both logs have passed it",
    },
}


def format_query_list() -> str:
    return "\n".join(
        f"{name:28}{inspect.getdoc(query)}" for name, query in sorted(QUERIES.items())
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedgauge", description="Analytics jobs for the feed and message logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            epilog=format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Batch jobs show or save their result; streaming jobs block until termination."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save")
    spark = SparkSession.builder.appName(f"feedgauge {command}").getOrCreate()
    result = COMMANDS[command](spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
