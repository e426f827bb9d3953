"""Tests for periodic run detection and the underlying convolution."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.convolution import PRIMITIVE_ROOTS, occurrences, squared_differences
from feedgauge.llm.periodic import collapse_batch, collapse_runs, longest_run
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import records


def find_runs_brute_force(words, min_words=12):
    """Return (start, length, period) for each run by checking every period at every word position."""
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_equal, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            group_length = len(list(group))
            if is_equal and group_length + period >= max(min_words, 2 * period):
                min_periods.setdefault((start, group_length + period), period)
            start += group_length
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(text, min_words=12):
    words = split_words(text)
    runs = find_runs_brute_force(words, min_words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        tuple(runs),
        len(dropped_indices),
        " ".join(word for i, word in enumerate(words) if i not in dropped_indices),
    )


def outcome(row):
    return (
        tuple(tuple(run.values()) for run in row["runs"]),
        row["dropped_words"],
        row["text"],
    )


def run_collapse_batch(texts, min_words=12):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [outcome(row) for row in collapse_batch(batch, min_words).to_pylist()]


@pytest.mark.parametrize("prime", PRIMITIVE_ROOTS)
@pytest.mark.parametrize(("width", "length"), [(1, 1), (2, 7), (16, 47), (64, 256)])
def test_convolution_matches_exact_sums_modulo_prime(prime, width, length):
    rng = np.random.default_rng(width)
    blocks, windows = (
        rng.integers(2**31, size=(num_rows, 3), dtype=np.uint64)
        for num_rows in (width, length)
    )
    differences = (
        windows[i : i + width].astype(object) - blocks.astype(object)
        for i in range(length - width + 1)
    )
    expected = [list((diff**2).sum(axis=0) % prime) for diff in differences]
    assert squared_differences(blocks, windows, prime).tolist() == expected


def test_collision_modulo_one_prime_is_not_a_match():
    prime, deltas = next(iter(PRIMITIVE_ROOTS)), []
    while remainder := prime - sum(value**2 for value in deltas):
        deltas.append(int(remainder**0.5))
    block = np.zeros((len(deltas), 1), np.uint64)
    window = np.array([*deltas, *[0] * len(deltas)], np.uint64)[:, None]
    assert squared_differences(block, window, prime)[0, 0] == 0
    assert occurrences(block, window)[0].tolist() == [len(deltas)]


PERIODIC_TEXTS = st.recursive(
    st.text("abc", max_size=7),
    lambda inner: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:300],
        st.lists(inner),
        st.integers(1, 6),
    ),
    max_leaves=12,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(PERIODIC_TEXTS, min_size=1, max_size=4), st.integers(2, 40))
def test_nested_repetitions_match_brute_force(strings, min_words):
    texts = [" ".join(chars) for chars in strings]
    assert run_collapse_batch(texts, min_words) == [
        reference_collapse(text, min_words) for text in texts
    ]


def test_minimum_run_length_boundary_for_each_period_and_offset():
    texts = []
    for period in range(1, 70):
        for offset in range(9):
            run_words = [f"w{i % period}" for i in range(max(12, 2 * period))]
            texts += [
                " ".join([*map(str, range(offset)), *words])
                for words in (run_words, run_words[:-1])
            ]
    actual = run_collapse_batch(texts)
    assert actual == [reference_collapse(text) for text in texts]
    assert [len(runs) for runs, *_ in actual] == [1, 0] * (len(texts) // 2)


def test_highly_repetitive_texts_match_brute_force():
    rng, fibonacci = random.Random(4), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(1024)]
    growing_runs = "b".join("a" * n for n in range(40))
    phase_shifted = "ab" * 150 + "ba" * 150
    texts = [
        " ".join(chars)
        for chars in (
            fibonacci[-1],
            thue_morse,
            growing_runs,
            phase_shifted,
            rng.choices("ab", k=900),
        )
    ]
    assert run_collapse_batch(texts) == [reference_collapse(text) for text in texts]


def test_runs_do_not_cross_document_boundaries():
    texts = ["a b c d e f g"] * 9 + [" ".join("x" * 11)] * 3
    assert run_collapse_batch(texts) == [((), 0, text) for text in texts]


def test_searches_long_texts_without_truncation(spark):
    half = " ".join(f"w{i}" for i in range(70_001))
    actual = records(
        collapse_runs(
            documents(spark, [(1, "ha " * 200_000), (2, f"first {half}\n{half} last")])
        )
    )
    assert {row["doc_id"]: outcome(row) for row in actual} == {
        1: (((0, 200_000, 1),), 199_999, "ha"),
        2: (((1, 140_002, 70_001),), 70_001, f"first {half} last"),
    }


def test_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, f"{generate_text(1, 20)} " + "Né né\t🙂\n" * 5)] * 2,
    ]
    actual = Counter(
        (row["doc_id"], outcome(row))
        for row in records(collapse_runs(documents(spark, rows)))
    )
    assert actual == Counter(
        (doc_id, reference_collapse(text)) for doc_id, text, *_ in rows
    )
    assert collapse_runs(documents(spark, [])).count() == 0


def test_longest_run_breaks_ties_by_earliest_start(spark):
    rows = [(1, "x " * 12 + "a b " * 7 + "c " * 14), (2, "no run")]
    actual = collapse_runs(documents(spark, rows)).select("doc_id", longest_run())
    assert dict(actual.collect()) == {1: (12, 14, 2), 2: None}
