"""Tests for exact deduplication against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from feedgauge.llm import queries
from feedgauge.llm.exact import drop_exact_duplicates, find_exact_duplicates, sha256
from feedgauge.llm.queries_sql import EXACT_DEDUP_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    id_sort_key,
    documents,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\t\r\nb",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a b",
    "ab",
]
ROWS = [
    *(
        (
            doc_id,
            (
                "the very common text"
                if doc_id % 3 == 0
                else generate_text(doc_id % 40, 5)
            ),
        )
        for doc_id in range(300, 0, -1)
    ),
    *enumerate(WHITESPACE_VARIANTS, 400),
    *(
        (doc_id, generate_text(1, 30_000) + suffix)
        for doc_id, suffix in enumerate(["", "", "."], 500)
    ),
    *EDGE_CASE_ROWS,
]


def expected_rows():
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(ROWS, key=lambda row: id_sort_key(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return [
        (*row, rows[0][0], len(rows), i == 0)
        for rows in groups.values()
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["sha256", "colliding"]
)
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    actual = find_exact_duplicates(documents(spark, ROWS, 7), salts=3, digest=digest)
    assert row_multiset(actual, "doc_id", "keep_id", "group_size", "kept") == Counter(
        (r[0], *r[2:]) for r in expected_rows()
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert row_multiset(deduped, "doc_id", "text", "row_key") == Counter(
        (*r[:2], "extra") for r in expected_rows() if r[-1]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.exact_dedup(spark, sample), run_sql(sample, EXACT_DEDUP_SQL)
    )
