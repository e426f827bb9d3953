"""Test the graph operators against a reference breadth-first search in plain Python."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest

from feedgauge import cluster
from feedgauge.operators import graph
from feedgauge.operators.graph import message_circles, treatment_spillover_hops
from feedgauge.plans import models as queries
from feedgauge.plans.common_sql import TEST_WEEK
from tests.support import (
    make_feed_df,
    feed_row,
    make_message_df,
    message_row,
    read_rows,
    records,
    run_sql,
    sorted_tuples,
)


def extract_edges(message_rows):
    return {
        edge
        for row in message_rows
        if None not in (edge := (row["user_id"], row["receiver_id"]))
    }


def search(edges, sources):
    """Map each reachable node to (distance, nearest source) using BFS, breaking ties by smallest source ID."""
    visited = {}
    frontier = {source: (0, source) for source in sources}
    while frontier:
        visited |= frontier
        candidates = defaultdict(list)
        for sender, receiver in edges:
            if sender in frontier and receiver not in visited:
                candidates[receiver].append(
                    (frontier[sender][0] + 1, frontier[sender][1])
                )
        frontier = {node: min(paths) for node, paths in candidates.items()}
    return visited


def expected_circles(message_rows):
    edges = extract_edges(message_rows)
    mutual_edges = {
        (src, dst) for src, dst in edges if src != dst and (dst, src) in edges
    }
    component_stats = {}
    for user_id in sorted({user_id for edge in edges for user_id in edge}):
        if user_id not in component_stats:
            component = search(mutual_edges, [user_id])
            component_stats |= {
                member: (
                    user_id,
                    len(component),
                    sum(src == member for src, _ in mutual_edges),
                )
                for member in component
            }
    return sorted((user_id, *stats) for user_id, stats in component_stats.items())


def expected_hops(feed_rows, message_rows):
    control_ids, treated_ids = (
        {row["user_id"] for row in feed_rows if row["exp_group"] == arm} - {None}
        for arm in (1, 2)
    )
    shortest_paths = search(extract_edges(message_rows), treated_ids)
    return sorted(
        (user_id, *shortest_paths.get(user_id, (None, None))) for user_id in control_ids
    )


@pytest.fixture(params=["broadcast", "salted"])
def passes(request, monkeypatch):
    """Count the graph operators' Spill calls under each skew join strategy (broadcast and salted)."""
    if request.param == "salted":
        monkeypatch.setattr(cluster, "BROADCAST_ROWS", 0)
    with patch.object(graph, "Spill", wraps=cluster.Spill) as spill_spy:
        yield spill_spy


def test_connected_components_match_bfs_on_logs(spark, data_dir):
    expected = expected_circles(read_rows(data_dir, "message_actions"))
    assert sorted(sorted_tuples(queries.message_circles(spark, data_dir))) == expected


def test_connected_components_with_long_chain_hub_and_large_ids(spark, passes):
    rng = random.Random(4)
    mutual_edges = [
        *pairwise(range(2**60, 2**60 + 150)),
        *((-5, neighbour) for neighbour in range(200)),
    ]
    mutual_edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    one_way_edges = [(0, 2**60), (7000, 7000), (7001, 7002), (7003, None), (None, 7004)]
    message_rows = [
        message_row(*edge)
        for edge in [
            *mutual_edges,
            *mutual_edges,
            *(pair[::-1] for pair in mutual_edges),
            *one_way_edges,
        ]
    ]
    assert sorted(
        sorted_tuples(message_circles(make_message_df(spark, message_rows)))
    ) == expected_circles(message_rows)
    assert passes.call_count < 25


def test_spillover_hops_match_bfs_on_logs(spark, data_dir):
    tables = ("feed_actions", "message_actions")
    feed_rows, message_rows = (
        records(run_sql(data_dir, f"SELECT * FROM {table} WHERE {TEST_WEEK}"))
        for table in tables
    )
    assert sorted(
        sorted_tuples(queries.treatment_spillover_hops(spark, data_dir))
    ) == expected_hops(feed_rows, message_rows)


def test_spillover_hops_on_chains_with_ties_cycles_and_dead_ends(spark, passes):
    rng = random.Random(5)
    large_id = 2**60 + 1
    chain_length = 500
    mutual_edges = list(pairwise([3, *range(2000, 2300), 4]))
    edges = [
        *pairwise([large_id, *range(1000, 1000 + chain_length)]),
        (900, 3),
        (None, 901),
        (901, 901),
    ]
    edges += [
        *mutual_edges,
        *(edge[::-1] for edge in mutual_edges),
        *pairwise([5, *range(3000, 3007), 3000]),
    ]
    edges += [(rng.randrange(80), rng.randrange(80)) for _ in range(200)]
    message_rows = [message_row(*edge) for edge in edges]
    feed_rows = [
        feed_row(user_id, exp_group=2) for user_id in (large_id, 3, 4, 5, None)
    ]
    feed_rows += [
        feed_row(user_id, exp_group=1)
        for user_id in (*range(5, 80), 900, 901, *range(1000, 3010), None)
    ]
    result_df = treatment_spillover_hops(
        make_feed_df(spark, feed_rows), make_message_df(spark, message_rows), 1, 2
    )
    expected = expected_hops(feed_rows, message_rows)
    assert (999 + chain_length, chain_length, large_id) in expected
    assert sorted(sorted_tuples(result_df)) == expected
    assert passes.call_count < 30


def test_each_iteration_writes_only_improved_paths(spark):
    depth, spills = 6, []
    edges = [
        (node, node // 3 * 3 + 3 + offset)
        for node in range(3 * depth)
        for offset in range(3)
    ]

    def record_spill(df):
        spills.append(cluster.Spill(df))
        return spills[-1]

    with patch.object(graph, "Spill", record_spill):
        edges_df = spark.createDataFrame(edges, "sender long, receiver long")
        result_df = graph.nearest_sources(edges_df, spark.range(2).toDF("node"))
    assert {node: tuple(path) for node, *path in sorted_tuples(result_df)} == search(
        edges, [0, 1]
    )
    assert [spill.count for spill in spills if "hops" in spill.rows.columns] == [
        2,
        *[3] * depth,
        0,
    ]
