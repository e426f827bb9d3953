"""Tests for line, paragraph and passage deduplication."""

import random
import re
import unicodedata
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedgauge import cluster
from feedgauge.llm import queries
from feedgauge.llm.repeats import DedupConfig, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    generate_text,
    split_words,
)
from tests.support import read_rows, records


def collect_cleaned_texts(result_df, texts):
    """Return cleaned text by document ID, asserting that it equals the original minus the removed spans."""
    rows = records(result_df)
    for row in rows:
        text = texts[row["doc_id"]]
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert (
            text == row["text"]
            and len(texts[row["doc_id"]]) - len(text) == row["removed_chars"]
        )
    return {row["doc_id"]: row["text"] for row in rows}


def removed_word_indices(result_df, texts):
    """Return the indices of words inside removed spans, keyed by document ID."""
    removed = {doc_id: set() for doc_id in texts}
    for row in records(result_df):
        for span in row["removed_spans"]:
            start, stop = (
                len(split_words(texts[row["doc_id"]][: span[boundary]]))
                for boundary in ("start", "end")
            )
            removed[row["doc_id"]].update(range(start, stop))
    return removed


def repeated_word_indices(texts, ngram_size):
    """Return the indices of words in previously seen lines or n-grams, keyed by document ID.

    If an n-gram overlaps its own first occurrence, the words of that first occurrence are excluded.
    """
    first_occurrences = {}
    repeated = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        normalized = unicodedata.normalize("NFKD", text).lower()
        words = split_words(normalized)
        line_ends = accumulate(
            len(split_words(line)) for line in normalized.split("\n")
        )
        for start, stop in sorted(
            {*pairwise([0, *line_ends]), *enumerate(range(ngram_size, len(words) + 1))}
        ):
            first_doc_id, first_stop = first_occurrences.setdefault(
                hash(tuple(words[start:stop])), (doc_id, stop)
            )
            repeated[doc_id].update(
                range(max(start, first_stop) if first_doc_id == doc_id else start, stop)
            )
    return repeated


@pytest.mark.parametrize(
    ("kind", "between"), [("line", r"\n"), ("paragraph", r"\n\s*\n")]
)
def test_keeps_only_first_occurrence_of_line_or_paragraph(spark, kind, between):
    rng = random.Random(2)
    lines = [f"{generate_text(seed, seed % 6)} é" for seed in range(12)]
    variants = [
        str,
        str.upper,
        lambda line: line.replace(" ", "\t "),
        lambda line: f" {line}\r",
    ]

    def generate_line():
        return rng.choice(variants)(rng.choice(lines)) + rng.choice(["\n", "\n \n"])

    texts = {
        doc_id: "".join(generate_line() for _ in range(4)) for doc_id in range(1200)
    }
    seen = set()
    expected = {doc_id: [] for doc_id in texts}
    for doc_id, text in texts.items():
        for unit in re.split(between, text):
            normalized = tuple(split_words(unit.lower()))
            expected[doc_id] += (
                split_words(unit)
                if len(normalized) < 3 or normalized not in seen
                else []
            )
            seen.add(normalized)
    actual = collect_cleaned_texts(
        remove_repeats(documents(spark, texts.items()), DedupConfig(kind, 3, None)),
        texts,
    )
    assert {doc_id: split_words(text) for doc_id, text in actual.items()} == expected


def test_removes_short_duplicate_lines_by_default_regardless_of_frequency(
    spark, tmp_path
):
    # The boilerplate is synthetic.
    texts = {
        n: f"Home\n{generate_text(n, 12)}\nShare this page with a friend"
        for n in range(300)
    }
    texts |= {300: "only twice\nagain\nagain", 301: "its own line\nOnly twice"}
    documents(spark, texts.items(), clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = {n: generate_text(n, 12) for n in range(300)} | {
        0: texts[0],
        300: "only twice\nagain",
        301: "its own line",
    }
    assert (
        collect_cleaned_texts(
            queries.repeated_text_removal(spark, str(tmp_path)), texts
        )
        == expected
    )


def test_orders_occurrences_by_rank_and_preserves_line_breaks(spark):
    texts = {
        1: "top\nﬁne line\n\nend",
        2: "fine line\nrest",
        3: "a\nFine line",
        4: "fine line",
        5: "b\nfine line",
    }
    rank = when(col("doc_id") > 1, F.abs(col("doc_id") - 3))
    actual = collect_cleaned_texts(
        remove_repeats(documents(spark, texts.items()), DedupConfig(min_words=2), rank),
        texts,
    )
    assert actual == {1: "top\n\nend", 2: "rest", 3: texts[3], 4: "", 5: "b"}


def test_removes_mid_line_duplicate_passages_and_keeps_short_ones(spark):
    lengths = [50, 51, 300, 34] * 25
    texts = {
        2 * n
        + copy: f"{generate_text(1000 + n + copy, n % 9)} <{copy}> {generate_text(n, length)} <{copy}> {generate_text(2000 + n, 7)}"
        for n, length in enumerate(lengths)
        for copy in (0, 1)
    }
    texts[999] = "again and " * 10_000
    actual = collect_cleaned_texts(
        remove_repeats(documents(spark, texts.items())), texts
    )
    for n, length in enumerate(lengths):
        num_removed = len(split_words(texts[2 * n + 1])) - len(
            split_words(actual[2 * n + 1])
        )
        assert actual[2 * n] == texts[2 * n] and actual[2 * n + 1].count("<1>") == 2
        assert num_removed == (length if length >= 50 else 0)
    assert 35 <= len(split_words(actual[999])) < 50


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_entire_passage_matching_any_earlier_occurrence(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(cluster, "BROADCAST_ROWS", 1)
    else:
        monkeypatch.setattr(cluster, "UNSPLIT_ROWS", 2)
    texts, expected = {}, {}
    for n in range(20):
        passage = generate_text(n, 70)
        intra_doc_passage = generate_text(100 + n, 50 + n)
        excerpt = " ".join(split_words(passage)[8:62])
        cases = [
            (f"a{n} {excerpt} b{n}", f"a{n} {excerpt} b{n}"),
            (f"c{n} {passage} d{n}", f"c{n} {passage} d{n}".replace(f"{excerpt} ", "")),
            (f"é{n} {passage.upper()} f{n}", f"é{n} f{n}"),
            (f"{passage} g{n}", f"g{n}"),
            (f"h{n} {passage}", f"h{n}"),
            (
                f"i{n} {intra_doc_passage} j{n} {intra_doc_passage} k{n}",
                f"i{n} {intra_doc_passage} j{n} k{n}",
            ),
            (f"l{n} j{n} {intra_doc_passage} k{n} m{n}", f"l{n} m{n}"),
        ]
        for doc_id, (text, cleaned_text) in enumerate(cases, len(texts)):
            texts[doc_id], expected[doc_id] = text, cleaned_text
    assert (
        collect_cleaned_texts(remove_repeats(documents(spark, texts.items())), texts)
        == expected
    )


def test_seed_length_line_does_not_match_itself(spark):
    texts = {
        n: "\n".join(generate_text(3 * n + line, 35) for line in range(1 + n % 3))
        for n in range(60)
    }
    actual = records(remove_repeats(documents(spark, texts.items())))
    assert {row["doc_id"]: row["text"] for row in actual} == texts
    assert not any(row["removed_spans"] for row in actual)


def test_fully_removes_frequent_passage_from_all_but_first_document(spark):
    passage = generate_text(1, 64)
    texts = {n: f"<{n}> start{n % 3} {passage} end{n % 2} </{n}>" for n in range(1500)}
    expected = {0: texts[0], 1: "<1> start1 end1 </1>", 2: "<2> start2 </2>"}
    actual = collect_cleaned_texts(
        remove_repeats(documents(spark, texts.items())), texts
    )
    assert actual == {n: f"<{n}> </{n}>" for n in texts} | expected


def test_keeps_distinct_lines_that_collide_under_polynomial_hash(spark):
    texts = {
        flip: " ".join("ab"[(i.bit_count() + flip) % 2] for i in range(2048))
        for flip in (0, 1)
    }
    assert (
        collect_cleaned_texts(
            remove_repeats(
                documents(spark, texts.items()), DedupConfig(passage_words=None)
            ),
            texts,
        )
        == texts
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = remove_repeats(
        documents(spark, EDGE_CASE_ROWS), DedupConfig(min_words=1)
    )
    expected = [
        (doc_id, "" if (doc_id, text) == (None, "one") else text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert row_multiset(result_df, "doc_id", "text") == Counter(expected)
    assert remove_repeats(documents(spark, [])).count() == 0


def test_removes_duplicates_and_preserves_unique_documents_in_sample_corpus(
    spark, sample
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    result_df = remove_repeats(
        queries.read_table(spark, sample, "documents"), DedupConfig(min_words=20)
    )
    actual = collect_cleaned_texts(result_df, texts)
    seen = set()
    outcomes = Counter()
    for doc_id, text in sorted(texts.items()):
        words = split_words(text.lower())
        longest_repeat = 0
        for ngram_size in (20, 50):
            for i in range(len(words) - ngram_size + 1):
                ngram_hash = hash(tuple(words[i : i + ngram_size]))
                longest_repeat = ngram_size if ngram_hash in seen else longest_repeat
                seen.add(ngram_hash)
        outcomes[longest_repeat, actual[doc_id] != text] += 1
    assert outcomes[50, True] > 50 and outcomes[0, False] > 500
    assert outcomes[50, False] == outcomes[0, True] == 0


def test_removes_all_duplicate_spans_and_no_other_words_in_sample_corpus(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    removed = removed_word_indices(queries.repeated_text_removal(spark, sample), texts)
    required = repeated_word_indices(texts, 50)
    allowed = repeated_word_indices(texts, 35)
    assert any(required.values()) and not all(allowed.values())
    assert [
        doc_id
        for doc_id in texts
        if not required[doc_id] <= removed[doc_id] <= allowed[doc_id]
    ] == []
