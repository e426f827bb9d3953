"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Candidate cutoffs are fixed before any label is seen: a grid of levels along which every rule moves from its lenient
to its strict cutoff. The labelled documents are therefore a true holdout. In each stratum, a level is certified if
an exact binomial test rules out that it rejects more than ``max_false_rejection`` of the good documents, or
equivalently, if the Clopper-Pearson upper bound is below that rate. Levels are nested, which allows fixed-sequence
testing, and ``error_probability`` is split across strata by Bonferroni correction. With probability at least
``1 - error_probability``, all certified levels in all strata satisfy the bound, so any of them may be selected
(Angelopoulos et al., "Learn then Test", 2021).

Only DataFrame functions are used, and texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from feedgauge.cluster import Spill, lookup_join
from feedgauge.functions.distributions import binomial_cdf
from feedgauge.llm.text import WORD_PATTERN, bind_once, sanitize_text, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if the ratio ``count / per`` exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, tightness: Column) -> Column:
        """Interpolate the cutoff geometrically between tightness 0 (lenient) and 1 (strict)."""
        return self.lenient * F.pow(lit(self.strict / self.lenient), tightness)

    def tolerated_tightness(self) -> Column:
        """Return the tightness above which a document is rejected, or null if it is never rejected."""
        return log(try_divide(self.count, self.per) / self.lenient) / math.log(
            self.strict / self.lenient
        )


RULES = (
    QualityRule("symbol_share", "n_symbols", "word_chars", lenient=0.5, strict=0.01),
    QualityRule("capital_share", "n_capitals", "word_chars", lenient=0.9, strict=0.15),
    QualityRule(
        "duplicate_line_share", "n_dup_lines", "n_lines", lenient=0.95, strict=0.4
    ),
    QualityRule("mean_word_length", "word_chars", "n_words", lenient=50.0, strict=10.0),
)


@dataclass(frozen=True)
class RiskControlConfig:
    """Calibration settings: the quality rules, the number of candidate ``levels`` and the target risk bound."""

    max_false_rejection: float = 0.05
    error_probability: float = 0.05
    levels: int = 50
    rules: tuple[QualityRule, ...] = RULES

    def first_rejecting_level(self) -> Column:
        """Return the lowest level (1-based) that rejects a document, or ``levels + 1`` if none does."""
        tightness = least(
            *(rule.tolerated_tightness() for rule in self.rules), lit(1.0)
        )
        return greatest(floor(tightness * self.levels) + 1, lit(1)).cast("int")


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WINDOW``."""
    starts = sequence(lit(1), size(word_array) - (REPEAT_WINDOW - 1))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_entries, i - 1).window) | (
                entry.window == get(sorted_entries, i + 1).window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = arrays_zip(ngrams, starts).cast(
            "array<struct<window: string, start: int>>"
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(sort_array(entries), find_duplicate_starts),
                count_covered_words,
            )
        )

    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(word_array, start, REPEAT_WINDOW))
    )
    return when(
        size(word_array) > REPEAT_WINDOW, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(
        concat_ws("", regexp_extract_all(text, lit(f"{character_class}+"), 0))
    )


def compute_quality_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, the counts used by the quality rules and a ``base_failed`` flag.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by 5-grams
    that occur more than once. The base check fails if a text is too short or too repetitive.
    """
    text = col("text")
    word_array = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id",
        col(stratum_col).alias("stratum"),
        sanitize_text("text").alias("text"),
        words("text").alias("words"),
        F.filter(
            split(sanitize_text("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    count_exprs = {
        "n_words": size(word_array),
        "word_chars": length(concat_ws("", word_array)),
        "n_symbols": _count_matching_chars(text, f"[{SYMBOLS}]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(word_array),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
        "n_lines": size(lines),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_holdout_labels(
    signals: DataFrame, labels: DataFrame, config: RiskControlConfig
) -> DataFrame:
    """Count the ``good`` and ``bad`` labelled documents by stratum and first rejecting level (``first``)."""
    doc_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    base_passed = signals.where(~col("base_failed"))
    rejection_levels = base_passed.select(
        "doc_id", "stratum", config.first_rejecting_level().alias("first")
    ).distinct()
    is_good = col("quality") == 1
    return (
        rejection_levels.join(doc_labels, "doc_id")
        .groupBy("stratum", "first")
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
    )


def select_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    config: RiskControlConfig = RiskControlConfig(),
) -> DataFrame:
    """Return the selected ``level``, its ``cutoffs`` and its test statistics for each stratum with a certified level.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The guarantee applies to good documents that
    pass the base check. The certified level with the fewest misclassifications is selected; ties go to the most lenient.
    """
    holdout_counts = Spill(_count_holdout_labels(signals, labels, config)).rows
    num_strata = max(1, holdout_counts.select("stratum").distinct().count())
    is_rejected = col("first") <= col("level")
    level_stats = (
        holdout_counts.withColumn(
            "level", explode(sequence(lit(1), lit(config.levels)))
        )
        .groupBy("stratum", "level")
        .agg(
            F.sum("good").alias("good"),
            F.sum(when(is_rejected, col("good")).otherwise(0)).alias("good_rejected"),
            F.sum("bad").alias("bad"),
            F.sum(when(is_rejected, col("bad")).otherwise(0)).alias("bad_rejected"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(col("good_rejected"), col("good"), config.max_false_rejection),
        )
    )
    # The p-values increase with the level, so this filter is equivalent to fixed-sequence testing.
    certified = level_stats.where(
        col("p_value") <= config.error_probability / num_strata
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        col("good_rejected") - col("bad_rejected"), "level"
    )
    cutoffs = struct(
        *(
            rule.cutoff(col("level") / config.levels).alias(rule.name)
            for rule in config.rules
        )
    )
    best_levels = certified.withColumn("place", row_number().over(rank_window)).where(
        col("place") == 1
    )
    return best_levels.drop("place").withColumn("cutoffs", cutoffs)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    config: RiskControlConfig = RiskControlConfig(),
) -> DataFrame:
    """Return the output of ``compute_quality_signals`` with a ``kept`` flag and the ``level`` of each row's stratum.

    A stratum with too few labels to certify any level gets level 0, where only the base check applies. Null is
    treated as its own stratum. Null or empty text has no words and fails the base check. Duplicate rows are all
    returned but count once in calibration. Null labels and null ids are excluded from calibration, and a document with
    conflicting labels counts as good. Very long texts are counted in full and use the same ratio cutoffs. Other columns
    are ignored, and empty input gives empty output.
    """
    signals = Spill(compute_quality_signals(docs, stratum_col)).rows
    # Wrap the stratum in a struct to make the join null-safe.
    join_key = struct("stratum").alias("group")
    levels = Spill(select_cutoffs(signals, labels, config).select(join_key, "level"))
    joined = lookup_join(
        signals.select("*", join_key),
        levels.rows,
        levels.count,
        "group",
        spread_by="doc_id",
        how="left",
    )
    level = coalesce("level", lit(0))
    is_kept = ~col("base_failed") & (config.first_rejecting_level() > level)
    return joined.select(*signals.columns, is_kept.alias("kept"), level.alias("level"))
