"""Tests for piecewise hash fingerprints and their similarity scores."""

from collections import Counter
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedgauge.llm.arrays import mix64
from feedgauge.llm.fingerprints import (
    BASE64_ALPHABET,
    FingerprintConfig,
    compute_fingerprints,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text

BYTE_HASHES = [
    int(value) % 2**32 for value in mix64(np.arange(1, 257, dtype=np.uint64))
]


def rotate_left(value, bits):
    return (value << bits | value >> (32 - bits)) % 2**32


def signature(data, block_size, config):
    """Compute a reference signature by updating a sliding-window rolling hash one byte at a time."""
    rolling_hash, boundaries = 0, [0]
    for i, byte in enumerate(data):
        rolling_hash = rotate_left(rolling_hash, 1) ^ BYTE_HASHES[byte]
        if i >= config.window:
            rolling_hash ^= rotate_left(
                BYTE_HASHES[data[i - config.window]], config.window
            )
        if (
            i + 1 >= config.window
            and rolling_hash * block_size < 2**32
            and len(boundaries) < config.most_pieces
        ):
            boundaries.append(i + 1)
    chunks = (
        data[start:end]
        for start, end in pairwise([*boundaries, len(data)])
        if start < end
    )
    return "".join(
        chr(BASE64_ALPHABET[xxhash.xxh3_64_intdigest(chunk) % 64]) for chunk in chunks
    )


def fingerprint(text, config=FingerprintConfig()):
    data = (text or "").encode()
    block_size = config.smallest_block
    while block_size * config.pieces < len(data):
        block_size *= 2
    while (
        block_size > config.smallest_block
        and len(signature(data, block_size, config)) < config.fewest_pieces
    ):
        block_size //= 2
    return f"{block_size}:{signature(data, block_size, config)}:{signature(data, 2 * block_size, config)}"


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (left_char != right_char),
                )
            )
    return costs[-1]


def compared(*fingerprints):
    parts = (value.split(":") for value in fingerprints)
    left, right = (
        {int(size): fine, 2 * int(size): coarse} for size, fine, coarse in parts
    )
    if (size := min(left.keys() & right.keys(), default=None)) is None:
        return 0.0
    return 1 - edit_distance(left[size], right[size]) / max(
        len(left[size]), len(right[size]), 1
    )


def compute_checked_similarities(spark, pairs):
    """Return each text pair's similarity, asserting that it is symmetric and matches the reference."""
    pairs_df = spark.createDataFrame(pa.table(dict(zip(("one", "other"), zip(*pairs)))))
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, "one", "one"), "other", "other"
    )
    rows = fingerprints_df.select(
        "one",
        "other",
        fingerprint_similarity("one", "other"),
        fingerprint_similarity("other", "one"),
    ).collect()
    assert all(
        score == reverse_score == pytest.approx(compared(left, right))
        for left, right, score, reverse_score in rows
    )
    return [row[2] for row in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text(max_size=60), st.integers(1, 30)), max_size=6),
    st.builds(
        FingerprintConfig, st.integers(1, 32), st.integers(1, 4), st.integers(1, 40)
    ),
)
def test_batch_fingerprints_match_bytewise_reference(parts, config):
    texts = [text * repeats for text, repeats in parts]
    actual = compute_fingerprints(pa.array(texts, pa.string()), config)
    assert actual.to_pylist() == [fingerprint(text, config) for text in texts]


def test_edge_cases_long_texts_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 60_000)), (2, "ha" * 5000)]
    docs = documents(spark, rows).withColumn("fingerprint", lit(0))
    actual = with_fingerprint(docs)
    assert actual.columns == docs.columns
    assert row_multiset(actual, "doc_id", "fingerprint") == Counter(
        (doc_id, fingerprint(text)) for doc_id, text, *_ in rows
    )
    assert fingerprint(None) == "3::"
    assert (
        max(map(len, fingerprint(rows[-2][1]).split(":")))
        <= FingerprintConfig().most_pieces
    )
    assert with_fingerprint(documents(spark, [])).count() == 0


def test_similarity_tracks_fraction_of_unchanged_text(spark):
    texts = [generate_text(n, 40 + n * n) for n in range(60)]

    def score_edits(fraction, apply_edit):
        edits = (
            (text, int(fraction * len(text)), generate_text(-n - 100, len(text)))
            for n, text in enumerate(texts)
        )
        return compute_checked_similarities(
            spark,
            [(text, apply_edit(text, size, new[:size])) for text, size, new in edits],
        )

    replaced_suffix_scores = score_edits(
        1 / 3, lambda text, size, new: text[:-size] + new
    )
    assert (
        min(replaced_suffix_scores) > 0.4 and 0.6 < mean(replaced_suffix_scores) < 0.72
    )
    added_prefix_scores = score_edits(0.05, lambda text, size, new: new + text)
    assert min(added_prefix_scores) > 0.8 and mean(added_prefix_scores) > 0.92
    unrelated_scores = score_edits(1, lambda text, size, new: new)
    assert max(unrelated_scores) < 0.2 and mean(unrelated_scores) < 0.07


def test_compares_only_equal_or_adjacent_block_sizes(spark):
    text = generate_text(1, 500)
    suffix = generate_text(2, 5000)
    pairs = [
        (text, text),
        (text, text + suffix[: len(text)]),
        (text, text + suffix),
        ("", None),
        ("", "a"),
    ]
    assert compute_checked_similarities(spark, pairs) == [
        1.0,
        pytest.approx(0.5, abs=0.15),
        0.0,
        1.0,
        0.0,
    ]
    assert spark.range(1).select(
        fingerprint_similarity(lit("3::"), lit(None).cast("string"))
    ).first() == (None,)
