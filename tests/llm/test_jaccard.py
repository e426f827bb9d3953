"""Tests for the trie-based Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from feedgauge.llm import jaccard, queries
from feedgauge.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from feedgauge.llm.queries_sql import JACCARD_JOIN_SQL
from feedgauge.llm.trie import SetTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    id_sort_key,
    documents,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows


def corpus():
    """Build near-duplicate clusters, a transitive chain, shared boilerplate, short texts and exact-threshold cases."""
    rng = random.Random(1)

    def mutate(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = generate_text(
                rng.randrange(9), rng.randint(0, 1)
            ).split()
        return " ".join(words)

    texts = [
        mutate(generate_text(n % 3, 60 + 30 * (n % 3)), rng.randint(0, 4))
        for n in range(200)
    ]
    texts += [
        " ".join(generate_text(7, 300).split()[i : i + 100]) for i in range(0, 200, 4)
    ]
    texts += [
        f"{generate_text(8, 50)} {generate_text(100 + n, n % 12)}" for n in range(60)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 9))) for _ in range(80)]
    texts += [generate_text(9, num_words) for num_words in (20, 22, 25)] + [
        "Été au lac",
        "été au lac",
        "ÉTÉ AU LAC",
    ]
    texts += [
        generate_text(10, 15_000),
        mutate(generate_text(10, 15_000), 40),
        *(generate_text(200 + n, 40) for n in range(30)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


ROWS = corpus()


def expected_rows(similarity):
    """Return each row's ID, shingle count, component ID, degree and whether it is first in its component."""
    sets = []
    for row in (rows := sorted(ROWS, key=lambda row: id_sort_key(row[0]))):
        words = split_words((row[1] or "").encode().lower().decode())
        starts = range(max(len(words) - similarity.words + 1, 1)) if words else ()
        sets.append({tuple(words[i : i + similarity.words]) for i in starts})
    roots, degrees = list(range(len(rows))), Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= similarity.percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            degrees.update((left, right))
            low, high = sorted((roots[left], roots[right]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return [
        (row[0], len(sets[n]), rows[roots[n]][0], degrees[n], roots[n] == n)
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize("percent", [30, 60, 90, 100])
def test_trie_search_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    sets = [
        np.flatnonzero(np.append(rng.random(11) < rng.random(), True))
        for _ in range(150)
    ]
    sizes = np.array([len(tokens) + (rng.random() < 0.2) for tokens in sets])
    trie = SetTrie()
    for label, tokens in enumerate(sets):
        trie.insert(label, tokens, sizes[label])
    start_mask = np.arange(12) != 1
    actual = {
        (label, probe)
        for label, probes in trie.matches(sets, sizes, percent, start_mask)
        for probe in probes
    }
    overlaps = {
        (a, b): np.intersect1d(sets[a], sets[b]) for a in range(150) for b in range(150)
    }
    assert actual == {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if start_mask[overlap[0]]
        and 100 * len(overlap) >= percent * (sizes[a] + sizes[b] - len(overlap))
    }


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [
        (SimilarityConfig(3, 90, tile_sets=4), False),
        (SimilarityConfig(2, 60, tile_tokens=1000), True),
    ],
)
def test_components_and_degrees_match_reference(spark, similarity, count_links):
    actual = jaccard_components(documents(spark, ROWS), similarity, count_links)
    assert row_multiset(actual, *actual.columns) == Counter(
        row[: 3 + count_links] for row in expected_rows(similarity)
    )


def test_avoids_quadratic_join_for_near_duplicate_cluster(spark):
    rows = [(n, f"{generate_text(1, 100)} {n} {n % 7}") for n in range(2000)]
    with patch.object(jaccard, "_join_tiles", wraps=jaccard._join_tiles) as join_spy:
        actual = jaccard_components(
            documents(spark, rows), SimilarityConfig(tile_sets=20)
        )
    assert row_multiset(actual, "component_id") == {(0,): len(rows)}
    assert sum(call.args[0].count() for call in join_spy.call_args_list) <= 3 * len(
        rows
    )


def count_tile_rows_and_components(spark, texts):
    with patch.object(jaccard, "_join_tiles", wraps=jaccard._join_tiles) as join_spy:
        components = jaccard_components(
            documents(spark, enumerate(texts)), SimilarityConfig(3, 90, tile_sets=20)
        )
    return sum(call.args[0].count() for call in join_spy.call_args_list), row_multiset(
        components, "component_id"
    )


def test_avoids_quadratic_join_for_pages_sharing_only_a_template(spark):
    template = generate_text(1, 100)
    pages = [
        " ".join([template, *(f"own{n}-{i}" for i in range(7))]) for n in range(1500)
    ]
    tile_rows, components = count_tile_rows_and_components(
        spark, [" ".join(template.split()[:-9]), *pages]
    )
    assert len(components) == 1 + len(pages) and tile_rows <= 6 * len(pages)


def test_prunes_candidates_with_too_many_unique_words(spark):
    suffixes = [
        " ".join(f"own{n}-{i}" for i in range(10 if n % 2 else 3)) for n in range(1500)
    ]
    tile_rows, components = count_tile_rows_and_components(
        spark, [f"{generate_text(1, 100)} {suffix}" for suffix in suffixes]
    )
    assert (
        components == {(0,): 750} | {(n,): 1 for n in range(1, 1500, 2)}
        and tile_rows <= 3 * 750
    )


def test_avoids_quadratic_join_for_disconnected_clusters(spark):
    texts = [
        f"{generate_text(1, 100)} {generate_text(2 + n % 2, 6)} {n}"
        for n in range(1500)
    ]
    tile_rows, components = count_tile_rows_and_components(spark, texts)
    assert components == {(0,): 750, (1,): 750} and tile_rows <= 3 * len(texts)


def make_syndicated_pages(copies):
    """Combine four articles with three footers. Footers are more frequent, so pages are indexed by article shingles."""
    return [
        f"{generate_text(n % 4, 100)} {make_footer(n % 3, 7)} {n}"
        for n in range(12 * copies)
    ]


def make_footer(site, num_words):
    return " ".join(f"site{site}-{i}" for i in range(num_words))


def test_avoids_quadratic_join_for_clusters_sharing_indexed_shingles(spark):
    pages = make_syndicated_pages(150)
    tile_rows, components = count_tile_rows_and_components(spark, pages)
    # Each page is in at most two blocks, where it is compared only with its own group and the two adjacent ones.
    assert components == {(n,): 150 for n in range(12)} and tile_rows <= 2 * 3 * len(
        pages
    )


def test_finds_single_edge_between_large_clusters(spark):
    pages = make_syndicated_pages(150)
    bridges = [
        f"{generate_text(article, 100)} {make_footer(site, 5)}"
        for article in range(4)
        for site in (0, 1)
    ]
    _, components = count_tile_rows_and_components(spark, pages + bridges)
    assert components == {(n,): 302 for n in (0, 1, 3, 6)} | {
        (n,): 150 for n in (2, 5, 8, 11)
    }


def test_new_edges_merge_existing_components_and_singletons(spark):
    labels = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 4), (4, 4), (5, 5), (6, 5)], "set_id long, label long"
    )
    edges = [
        (2, 1, 7),
        (3, 4, 7),
        (7, 7, 7),
        (5, 5, 5),
        (6, 5, 5),
        (8, 8, 9),
        (9, 9, 9),
    ]
    merged = jaccard._merge_components(
        labels, spark.createDataFrame(edges, "set_id long, label long, leader long")
    )
    groups = merged.groupBy("label").agg({"set_id": "collect_list"}).collect()
    assert sorted(sorted(set_ids) for _, set_ids in groups) == [
        [1, 2, 3, 4, 7],
        [5, 6],
        [8, 9],
    ]


def test_deduplication_keeps_first_row_per_component(spark):
    docs = documents(spark, ROWS)
    similarity = SimilarityConfig(tile_sets=8)
    deduped = drop_near_duplicates(docs, similarity)
    assert deduped.columns == docs.columns
    assert row_multiset(deduped, "doc_id") == Counter(
        row[:1] for row in expected_rows(similarity) if row[-1]
    )


def test_empty_input(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.jaccard_join(spark, sample), run_sql(sample, JACCARD_JOIN_SQL)
    )
