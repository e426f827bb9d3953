"""Tests for harmonic bin packing: token preservation, size classes and padding overhead."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from feedgauge.llm import queries
from feedgauge.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text
from tests.support import physical_plan, read_rows, records

ROWS = [
    *((n, generate_text(n, n % 70 if n < 200 else 5 * n - 950)) for n in range(300)),
    (500, generate_text(1, 20_000)),
    *EDGE_CASE_ROWS,
]


def collect_checked_sequences(chunks, capacity):
    """Group chunks by sequence ID, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequences[chunk["sequence_id"]]
        )
        assert 0 < chunk["length"] <= capacity - chunk["offset"]
        sequences[chunk["sequence_id"]].append(chunk)
    return sequences


@pytest.mark.parametrize(
    "layout",
    [
        PackingConfig(),
        PackingConfig(100, 5, 2),
        PackingConfig(128, 8, 64),
        PackingConfig(7, 9, 0),
    ],
)
def test_packs_each_token_once_and_fills_size_class_sequences(
    spark, vocabulary, ids_of, layout
):
    chunks = records(pack_documents(documents(spark, ROWS), vocabulary, layout))
    actual = Counter(
        (chunk["doc_id"], chunk["doc_tokens"], position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk["ids"], "<u4", chunk["length"]).tolist(), chunk["start"]
        )
    )
    encoded = [(row[0], ids_of(row[1])) for row in ROWS]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    class_sequences = [
        members
        for members in collect_checked_sequences(chunks, layout.capacity).values()
        if members[0]["size_class"]
    ]
    assert len({len(members) for members in class_sequences}) >= 3
    for members in class_sequences:
        assert (
            {layout.capacity // chunk["length"] for chunk in members}
            == {len(members)}
            == {members[0]["size_class"]}
        )


def test_size_class_k_packs_chunks_in_order_in_groups_of_k(spark, vocabulary, ids_of):
    layout = PackingConfig(100, 5, 2)
    by_class = defaultdict(list)
    for doc_id, text in ROWS[:200]:
        for start, length in layout.cut(len(ids_of(text))):
            by_class[100 // length].append((doc_id, start))
    expected = [
        by_class[k][i : i + k]
        for k in range(1, 6)
        for i in range(0, len(by_class[k]) - k + 1, k)
    ]
    sequences = collect_checked_sequences(
        records(pack_documents(documents(spark, ROWS[:200], 1), vocabulary, layout)),
        100,
    )
    class_sequences = (
        members for members in sequences.values() if members[0]["size_class"]
    )
    assert sorted(
        [(chunk["doc_id"], chunk["start"]) for chunk in members]
        for members in class_sequences
    ) == sorted(expected)


def test_spreads_duplicate_documents_across_sequences_with_little_padding(
    spark, vocabulary
):
    rows = [
        (n, generate_text(n, 3 + n % 300)) for n in range(900) for _ in range(1 + n % 3)
    ] + [(-1, "ever again")] * 3000
    chunks = records(pack_documents(documents(spark, rows, 1), vocabulary))
    sequences = collect_checked_sequences(chunks, 2048)
    placement_counts = Counter(
        (chunk["sequence_id"], chunk["doc_id"], chunk["start"]) for chunk in chunks
    )
    assert {
        doc_id for (_, doc_id, _), copies in placement_counts.items() if copies > 1
    } == {-1}
    assert sum(chunk["start"] == 0 for chunk in chunks) == len(rows)
    assert sum(chunk["length"] for chunk in chunks) > 0.96 * 2048 * len(sequences)


def test_large_slack_splits_only_documents_over_capacity():
    assert list(PackingConfig(100, 8, 50).cut(260)) == [(0, 100), (100, 100), (200, 60)]
    assert list(PackingConfig(100, 8, 2).cut(260)) == [
        (0, 100),
        (100, 100),
        (200, 50),
        (250, 10),
    ]


def test_packing_is_independent_of_input_order(spark, vocabulary):
    forward_df, reversed_df = (
        pack_documents(documents(spark, rows, 1), vocabulary)
        for rows in (ROWS, ROWS[::-1])
    )
    assert row_multiset(forward_df, *forward_df.columns) == row_multiset(
        reversed_df, *forward_df.columns
    )


def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary):
    chunks = pack_documents(
        documents(spark, ROWS[:60], 1), vocabulary, PackingConfig(20, 4, 10)
    )
    expected = collect_checked_sequences(records(chunks), 20)
    sequences = records(assemble_sequences(chunks, 20, pad_id=258))
    assert len(sequences) == len(expected) and {16, 19} <= {
        sequence["tokens"] for sequence in sequences
    }
    for sequence in sequences:
        members = expected[sequence["sequence_id"]]
        padding = (
            0 if sequence["tokens"] in (1, 2, 4, 8, 16) else 20 - sequence["tokens"]
        )
        assert (
            sequence["ids"]
            == b"".join(chunk["ids"] for chunk in members) + b"\2\1\0\0" * padding
        )
        assert list(zip(sequence["doc_ids"], sequence["offsets"])) == [
            (c["doc_id"], c["offset"]) for c in members
        ]


def test_decodes_invalid_utf8_as_replacement_characters(spark, vocabulary, ids_of):
    # The text intentionally contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, cast(x'61ff2062' AS string) AS text")
    (chunk,) = records(pack_documents(docs, vocabulary))
    assert np.frombuffer(chunk["ids"], "<u4").tolist() == ids_of("a\ufffd b")


def test_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_packs_sample_corpus_with_high_utilization_and_no_shuffle(
    spark, sample, ids_of
):
    query = queries.harmonic_packing(spark, sample)
    assert "Exchange" not in physical_plan(query)
    chunks = records(query)
    token_ids = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_rows(sample, "documents")
    }
    for chunk in chunks:
        assert chunk["ids_crc32"] == crc32(
            token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.98 * 2048 * len(collect_checked_sequences(chunks, 2048))
