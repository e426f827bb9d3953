"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted ``floor(rate)`` times, plus once
more with probability equal to the rate's fractional part. The draw is a hash of the document, so it is deterministic
across reruns and task retries. Documents only go through sums and lookup joins and are never partitioned by source, so
a dominant source causes no skew. Sources are never collected in one place either, so there can be one per host.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedgauge.cluster import Spill, lookup_join
from feedgauge.functions.distributions import seeded_uniform
from feedgauge.functions.measures import total
from feedgauge.llm.text import sanitize_text, word_count
from feedgauge.operators.ranking import with_preceding_weight

MAX_REPEATS = 3
SEED = 0


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    weight = lit(default_weight)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(lit(source)), float(value)).otherwise(
            weight
        )
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def _source() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("source")


def _fingerprint() -> Column:
    return xxhash64(col("doc_id").cast("long"), sanitize_text("text")).alias(
        "fingerprint"
    )


def _sample_copy_count(seed: int) -> Column:
    base_copies = floor("rate")
    return base_copies + (
        seeded_uniform(seed, "fingerprint") < col("rate") - base_copies
    ).cast("long")


def _with_source_rank(sizes: DataFrame) -> DataFrame:
    """Add a 0-based ``source_rank`` in code point order, with the null source last."""
    sort_key = struct(isnull("source").alias("is_null"), "source")
    partitioned = Spill(sizes.withColumn("order", sort_key)).rows.repartitionByRange(
        "order"
    )
    with_partition_id = Spill(
        partitioned.withColumn("range", spark_partition_id())
    ).rows
    return with_preceding_weight(
        with_partition_id, [], col("range"), "order", lit(1)
    ).withColumnRenamed("preceding", "source_rank")


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The excess from capped sources is redistributed until no further source reaches its cap, ``room``.
    """
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("room") <= col("weight") * words_per_weight
        sum_columns = (
            "source_size",
            when(is_capped, col("room")),
            when(~is_capped, col("weight")),
        )
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), *map(total, sum_columns)
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def compute_source_targets(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` in words, ``weight``, ``target`` in words and sampling ``rate``.

    A budget of ``share`` times the total word count is allocated by ``weight``, an expression over ``source``,
    ``source_size`` and ``source_rank``. Each target is capped at ``max_repeats`` times the source's size, and the excess
    is redistributed by weight while any source is below its cap. Null is treated as a regular source. A source with no
    words or without a positive weight gets a target of 0.
    """
    size = col("source_size")
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    weighted = _with_source_rank(sizes).select(
        "source", size, greatest(weight.cast("double"), lit(0.0)).alias("weight")
    )
    max_target = when(col("weight") > 0, size * float(max_repeats)).otherwise(0.0)
    sources = Spill(weighted.withColumn("room", max_target)).rows
    target = least("room", col("weight") * _solve_words_per_weight(sources, share))
    rate = when(
        size > 0, least(col("target") / size, lit(float(max_repeats)))
    ).otherwise(0.0)
    return sources.withColumn("target", target).withColumn("rate", rate).drop("room")


def _with_copy_counts(
    docs: DataFrame, targets: DataFrame, payload: Column, seed: int
) -> DataFrame:
    """Return each document's ``payload`` struct as ``carried``, its source's statistics and its number of ``copies``."""
    rows = docs.select(payload.alias("carried"), _source(), _fingerprint())
    rates = Spill(targets.withColumn("source", _source()))
    with_rates = lookup_join(
        rows, rates.rows, rates.count, "source", spread_by="fingerprint"
    )
    return with_rates.withColumn("copies", _sample_copy_count(seed))


def build_mix_plan(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the sampling decision that ``mix_sources`` makes for each row, including the rows it drops.

    The columns are ``doc_id``, its ``size``, the ``source_size`` and ``target`` of its source, the sampled word count
    ``taken``, the number of ``copies`` and the ``source``.
    """
    rows = _with_copy_counts(
        docs, targets, struct("doc_id", word_count("text").alias("size")), seed
    )
    sampled_words = (col("copies") * col("carried.size")).alias("taken")
    return rows.select(
        "carried.*", "source_size", "target", sampled_words, "copies", "source.source"
    )


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Resample documents to meet the ``targets`` from ``compute_source_targets``, preserving all columns.

    Whole documents are sampled independently, so a source meets its target in expectation, and more closely the more
    documents it has. Each text gets one draw regardless of length, including a null text, whose size is 0. Rows with
    the same id and text are counted separately but share one draw. Sources missing from ``targets`` are dropped, and
    empty input produces empty output.
    """
    rows = _with_copy_counts(docs, targets, struct("*"), seed)
    repeated = rows.select(
        "carried", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    return repeated.select("carried.*")
