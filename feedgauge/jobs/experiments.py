"""Experiment analysis jobs. Each returns a summary and writes its histograms to an output directory.

The histogram tables are partitioned by ``run``, which identifies the period and the arms, so analyses can share
a directory and a rerun overwrites only its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, date_add, lit, struct

from feedgauge.cluster import checkpoint
from feedgauge.functions.clock import DateRange
from feedgauge.operators import bootstrap, histograms, subsampling
from feedgauge.operators.experiments import compare_sensitivity
from feedgauge.operators.rollout import rollout_decisions
from feedgauge.operators.units import (
    ArmPair,
    compare_arms,
    side_totals,
    unit_cells,
    user_experiment_metrics,
)
from feedgauge.sources.outbox import DEFAULT_CHAT, Outbox, recipient
from feedgauge.sources.readers import scan_experiments, scan_feed_actions, scan_logs
from feedgauge.sources.tables import PartitionedTable

CONCLUSION = "experiment_conclusion"


def run_aa_test(
    spark: SparkSession,
    feed: str,
    output: str,
    period: DateRange,
    arms: ArmPair,
    sample_size: int | None = None,
    replicates: int = subsampling.REPLICATES,
    seed: int = subsampling.SEED,
) -> DataFrame:
    """Validate the traffic split using the false positive rate of Welch's t-test on subsamples of two untreated arms.

    The sample size defaults to 500, or half the smaller arm; an arm smaller than the sample is an error.
    Writes ``pvalue_histogram``.
    """
    population = subsampling.build_population(
        user_experiment_metrics(scan_feed_actions(spark, feed), period, arms), arms
    )
    size = population.sample_size(sample_size)
    pvalues = checkpoint(subsampling.aa_pvalues(population, size, replicates, seed))
    _write_histogram(
        histograms.pvalue_histogram(pvalues),
        f"{output}/pvalue_histogram",
        period,
        [arms],
    )
    return subsampling.aa_false_positive_rate(pvalues).select(
        *(
            lit(population.sizes[arm]).cast("long").alias(f"users_{side}")
            for side, arm in zip("ab", arms)
        ),
        lit(size).alias("sample_size"),
        "*",
    )


def run_ab_test(
    spark: SparkSession,
    feed: str,
    output: str,
    period: DateRange,
    arms: ArmPair,
    replicates: int = bootstrap.REPLICATES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Compare a control and a treatment arm by pooled CTR and a Poisson bootstrap of the difference.

    Writes ``user_ctr_histogram`` and ``bootstrap_histogram``.
    """
    cells = checkpoint(
        unit_cells(
            user_experiment_metrics(scan_feed_actions(spark, feed), period, arms)
        )
    )
    resampled = checkpoint(bootstrap.bootstrap_ctr(cells, replicates, seed))
    _write_histogram(
        histograms.metric_histogram(cells, [arms], ["ctr"]),
        f"{output}/user_ctr_histogram",
        period,
        [arms],
    )
    _write_histogram(
        histograms.bootstrap_histogram(resampled),
        f"{output}/bootstrap_histogram",
        period,
        [arms],
    )
    difference = (
        bootstrap.compare_bootstrap(resampled, *arms).select(struct("*")).scalar()
    )
    observed = side_totals(compare_arms(cells, [arms]))
    return observed.withColumn("difference", difference).select(
        *observed.columns, "difference.*"
    )


def run_linearized_test(
    spark: SparkSession,
    feed: str,
    output: str,
    period: DateRange,
    pairs: Sequence[ArmPair],
) -> DataFrame:
    """Test each control/treatment pair on per-user CTR and linearized likes.

    Writes ``metric_histogram``.
    """
    arms = {arm for pair in pairs for arm in pair}
    cells = checkpoint(
        unit_cells(
            user_experiment_metrics(scan_feed_actions(spark, feed), period, arms)
        )
    )
    _write_histogram(
        histograms.metric_histogram(cells, pairs),
        f"{output}/metric_histogram",
        period,
        pairs,
    )
    return compare_sensitivity(cells, pairs)


def decide_rollouts(
    spark: SparkSession,
    feed: str,
    messages: str,
    experiments: str,
    outbox: str,
    run_date: date,
    chat: str | None = None,
    fallback_chat: str = DEFAULT_CHAT,
) -> DataFrame:
    """Make a rollout decision for every registered experiment and write the conclusions to the outbox.

    A conclusion is stored under the day after its experiment ends, so retries and later runs overwrite it. It counts
    as a new message only if late-arriving events have changed the decision.
    """
    registry = scan_experiments(spark, experiments)
    decisions = checkpoint(
        rollout_decisions(*scan_logs(spark, feed, messages), registry, run_date)
    )
    finished = decisions.where(col("message").isNotNull()).join(
        registry, "experiment_id"
    )
    conclusions = finished.withColumn("recipient", recipient(chat, fallback_chat))
    subject = concat_ws(" ", "experiment_id", "decision")
    Outbox(spark, outbox).write_texts(
        CONCLUSION, date_add("last_date", 1), conclusions, subject
    )
    return decisions


def _write_histogram(
    histogram: DataFrame, location: str, period: DateRange, pairs: Sequence[ArmPair]
) -> None:
    run_key = "_".join(
        [
            str(period.first),
            str(period.last),
            *(f"{arm_a}v{arm_b}" for arm_a, arm_b in pairs),
        ]
    )
    df = histogram.withColumn("run", lit(run_key))
    PartitionedTable(df.sparkSession, location, df.schema, "run").replace_partitions(df)
