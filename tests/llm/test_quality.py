"""Test quality signals against a Python reference and the cutoffs' false rejection bound by simulation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.quality import (
    RULES,
    RiskControlConfig,
    compute_quality_signals,
    evaluate_quality,
    select_cutoffs,
)
from feedgauge.llm.queries_sql import QUALITY_COUNTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    labels,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, read_rows, records

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_quality_signals_match_reference(spark):
    ngram = "a b c d e"
    texts = [
        "x " * 5,
        "x " * 6,
        f"{ngram} {ngram}",
        f"{ngram} {generate_text(1, 40)}\n{ngram}",
        f"{ngram} {generate_text(1, 39)} {ngram}",
    ]
    texts += [
        "a\na\n \n \n\na \na\r\na",
        "<b>5% & #1 | *$*</b> 🙂",
        " ".join([generate_text(2, 9000), generate_text(3, 7)] * 2),
    ]
    texts += [generate_text(seed, 60, "ab").replace("a", "a ") for seed in range(20)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    signals_df = compute_quality_signals(documents(spark, rows))
    assert "Python" not in physical_plan(signals_df)
    assert row_multiset(signals_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (row[0], *expected_counts(row[1])) for row in rows
    )


def test_cutoffs_apply_only_to_strata_with_enough_labels(spark):
    # Synthesize low-quality documents by uppercasing normal text or inserting symbols.
    transforms = [
        str,
        str,
        str,
        str.upper,
        str,
        str,
        str,
        lambda text: text.replace(" ", "$$$ "),
    ]
    langs = ["en"] * 400 + [None] * 400 + ["rare"] * 40
    rows = [
        (n, transforms[n % 8](generate_text(n, 30)), lang)
        for n, lang in enumerate(langs)
    ]
    label_rows = [(n, int(n % 4 != 3), 0) for n in range(len(rows)) if n % 3] + [
        (1, 0, 0),
        (3, None, 0),
        (None, 1, 0),
    ]
    result_df = evaluate_quality(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), labels(spark, label_rows * 2)
    )
    expected = [(n, n % 4 != 3 or lang == "rare") for n, _, lang in rows]
    expected += [(row[0], not expected_counts(row[1])[-1]) for row in EDGE_CASE_ROWS]
    assert row_multiset(result_df, "doc_id", "kept") == Counter(expected)


def test_no_stratum_exceeds_its_false_rejection_limit(spark):
    """Symbol share is U(0, 0.2) for good documents and U(0.1, 0.2) for bad, so minimizing errors alone would over-reject."""
    num_strata = 60
    docs_per_stratum = 1200
    scale = 10**6
    rng = np.random.default_rng(3)
    ids = np.arange(num_strata * docs_per_stratum)
    zeros = np.zeros(num_strata * docs_per_stratum, np.int64)
    is_good = ids % 3 == 0
    symbol_counts = (scale * rng.uniform(np.where(is_good, 0, 0.1), 0.2)).astype(
        np.int64
    )
    columns = {
        "doc_id": ids,
        "stratum": ids // docs_per_stratum,
        "n_symbols": symbol_counts,
        "word_chars": zeros + scale,
    }
    signals_df = spark.createDataFrame(pa.table(columns | {"base_failed": zeros > 0}))
    labels_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "quality": is_good.astype(np.int32)})
    )
    config = RiskControlConfig(max_false_rejection=0.2, levels=400, rules=RULES[:1])
    selected = records(select_cutoffs(signals_df, labels_df, config))
    true_rates = [1 - row["cutoffs"]["symbol_share"] / 0.2 for row in selected]
    assert (
        len(selected) == num_strata
        and 0.05 < min(true_rates)
        and max(true_rates) <= 0.2
    )
    for row in selected:
        binomial_cdf = sum(
            math.comb(400, k) * 0.2**k * 0.8 ** (400 - k)
            for k in range(row["good_rejected"] + 1)
        )
        assert (
            row["p_value"] == pytest.approx(binomial_cdf)
            and binomial_cdf <= 0.05 / num_strata
        )


def test_selects_most_lenient_level_when_error_counts_tie(spark):
    rows = [(n, "en", 0 if n < 200 else 150, 1000, False) for n in range(220)]
    schema = "doc_id long, stratum string, n_symbols long, word_chars long, base_failed boolean"
    signals_df = spark.createDataFrame(rows, schema)
    config = RiskControlConfig(rules=RULES[:1])
    (selected,) = records(
        select_cutoffs(
            signals_df,
            labels(spark, [(n, int(n < 200), 0) for n in range(220)]),
            config,
        )
    )
    assert (selected["good_rejected"], selected["bad_rejected"]) == (0, 20)
    assert selected["level"] == min(
        level
        for (level,) in signals_df.select(config.first_rejecting_level()).collect()
    )
    assert selected["level"] < config.levels


def test_handles_empty_documents_or_labels(spark):
    assert (
        evaluate_quality(documents(spark, []), labels(spark, [(1, 1, 0)])).count() == 0
    )
    assert row_multiset(
        evaluate_quality(
            documents(spark, [(1, generate_text(1, 20))]), labels(spark, [])
        ),
        "kept",
    ) == {(True,): 1}


def test_sample_corpus_matches_sql_reference_and_meets_error_bounds(spark, sample):
    actual = queries.quality_thresholds(spark, sample).toArrow()
    assert_same_rows(
        actual.select(["doc_id", *COUNT_COLUMNS]), run_sql(sample, QUALITY_COUNTS_SQL)
    )
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")
    }
    evaluated_rows = [
        row for row in records(actual) if row["level"] and not row["base_failed"]
    ]
    confusion_matrix = Counter(
        (quality_by_id.get(row["doc_id"]), row["kept"]) for row in evaluated_rows
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
