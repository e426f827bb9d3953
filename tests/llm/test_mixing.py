"""Tests for source mixing against a reference that iteratively redistributes the excess from capped sources."""

import math
from collections import Counter, defaultdict

import pytest
import xxhash

from feedgauge import cluster
from feedgauge.llm import queries
from feedgauge.llm.mixing import (
    SEED,
    round_robin_weights,
    build_mix_plan,
    mix_sources,
    named_weights,
    compute_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    generate_text,
    split_words,
)
from tests.support import physical_plan, read_rows, records, sorted_tuples

DOCUMENT_COUNTS_BY_SOURCE = {
    "hot": 3000,
    "Zebra": 700,
    "apple": 150,
    "\U0001f600": 400,
    "Ａ": 30,
    None: 900,
}
SOURCES = [
    source for source, count in DOCUMENT_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [
    (n, generate_text(n, 5 + n % 11), "en", source) for n, source in enumerate(SOURCES)
]
ROWS += [*EDGE_CASE_ROWS, (1, " ", "en", "mute")]


def expected_targets(rows, weights=None, share=1.0):
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = (
        weights or {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)},
        {},
    )
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights.get(source)
        ]
        word_budget = share * sizes.total() - sum(capped.values())
        targets = {
            source: word_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | targets | capped
        capped |= newly_capped


@pytest.mark.parametrize(
    ("weights", "share"),
    [(None, 1.0), (None, 2.2), (None, 9.0), ({"hot": 1, None: 4.5}, 0.5)],
)
def test_source_targets_match_reference(spark, weights, share):
    weight = named_weights(weights) if weights else round_robin_weights((1, 2, 3))
    actual = dict(
        sorted_tuples(
            compute_source_targets(documents(spark, ROWS), weight, share),
            "source",
            "target",
        )
    )
    assert actual == pytest.approx(
        expected_targets([row[1::2] for row in ROWS], weights, share)
    )


@pytest.mark.parametrize("seed", [SEED, 5])
def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark, seed):
    docs = documents(spark, ROWS)
    by_source = defaultdict(list)
    for row in records(
        build_mix_plan(
            docs, compute_source_targets(docs, round_robin_weights((1, 2, 3))), seed
        )
    ):
        by_source[row["source"]].append(row)
    assert sum(map(len, by_source.values())) == len(ROWS)
    for rows in by_source.values():
        target = rows[0]["target"]
        size = rows[0]["source_size"]
        rate = target / size if size else 0
        assert (
            {row["copies"] for row in rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        std_dev = math.sqrt(
            sum(row["size"] ** 2 for row in rows) * (rate % 1) * (1 - rate % 1)
        )
        assert abs(sum(row["taken"] for row in rows) - target) <= 4 * std_dev + 1e-6


def hash_to_uniform(doc_id, text):
    def chain_hashes(*values):
        state = 42
        for value in values:
            state = xxhash.xxh64_intdigest(value, state)
        return state

    fingerprint = chain_hashes(doc_id.to_bytes(8, "little"), text.encode())
    return (
        chain_hashes(SEED.to_bytes(8, "little"), fingerprint.to_bytes(8, "little"))
        >> 11
    ) / 2**53


def test_extra_copy_is_bernoulli_sampled_at_fractional_rate(spark):
    rows = [(n, generate_text(n, 10), "en", f"host {n:04}") for n in range(3000)]
    docs = documents(spark, rows)
    plan = build_mix_plan(
        docs, compute_source_targets(docs, round_robin_weights((1, 2, 3)), share=1.2)
    )
    copies = dict(sorted_tuples(plan, "doc_id", "copies"))
    rates = (0.6, 1.2, 1.8)
    assert copies == {
        n: int(rates[n % 3]) + (hash_to_uniform(n, text) < rates[n % 3] % 1)
        for n, text, *_ in rows
    }
    for offset, rate in enumerate(rates):
        std_error = math.sqrt(rate % 1 * (1 - rate % 1) / 1000)
        assert sum(copies[n] for n in range(offset, 3000, 3)) / 1000 == pytest.approx(
            rate, abs=3.5 * std_error
        )


def test_long_text_is_counted_and_upsampled_without_truncation(spark):
    rows = [(1, generate_text(1, 200_000), "en", "books"), (2, "short", "en", "web")]
    docs = documents(spark, rows)
    targets = compute_source_targets(docs, named_weights({"books": 1}), share=9)
    assert sorted_tuples(targets, "source_size", "target") == [
        (1, 0),
        (200_000, 600_000),
    ]
    assert row_multiset(mix_sources(docs, targets), "doc_id", "text") == {
        rows[0][:2]: 3
    }


def test_mix_matches_plan_regardless_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs = documents(spark, ROWS)
    targets = compute_source_targets(docs, round_robin_weights((1, 2, 3)))
    planned_counts = Counter()
    for row in records(build_mix_plan(docs, targets)):
        planned_counts[row["doc_id"], row["source"], "extra"] += row["copies"]
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 0)
    mixed = mix_sources(documents(spark, ROWS[::-1], 5), targets)
    assert mixed.columns == docs.columns
    assert row_multiset(mixed, "doc_id", "source", "copies") == +planned_counts


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mix_sources(
            docs, compute_source_targets(docs, round_robin_weights((1, 2, 3)))
        ).count()
        == 0
    )


def test_mixes_sample_corpus_without_python_udfs_or_shuffle(spark, sample):
    docs = {
        row["doc_id"]: (row["text"], row["source"])
        for row in read_rows(sample, "documents")
    }
    targets = expected_targets(docs.values())
    query = queries.source_mix(spark, sample)
    assert not any(
        name in physical_plan(query) for name in ("Python", "Arrow", "hashpartitioning")
    )
    actual = {row["doc_id"]: (row["size"], row["target"]) for row in records(query)}
    assert actual == {
        n: (len(split_words(text)), pytest.approx(targets[source]))
        for n, (text, source) in docs.items()
    }
