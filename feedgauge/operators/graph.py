"""Graph algorithms on the message log, for experiments whose treatment can spill over between users.

Both algorithms run distributed iterations until convergence, writing each iteration to shared storage. Edges of
high-degree nodes are only aggregated or used in broadcast or salted joins, so they never land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from feedgauge.cluster import Spill, lookup_join, salt
from feedgauge.operators.filters import filter_arms
from feedgauge.operators.units import filter_assigned_events


def _deliveries(messages: DataFrame) -> DataFrame:
    edges = messages.select(
        col("user_id").alias("sender"), col("receiver_id").alias("receiver")
    )
    return edges.where(col("sender").isNotNull() & col("receiver").isNotNull())


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the undirected edges between ``low`` and ``high``.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This removes a
    constant fraction of the nodes on average, so even a chain needs only a logarithmic number of iterations.
    """
    min_hash_node = when(xxhash64("low") < xxhash64("high"), col("low")).otherwise(
        col("high")
    )
    mappings: list[Spill] = []
    remaining = None
    while remaining is None or remaining.count:
        candidates = links.select(
            explode(array("low", "high")).alias("node"), min_hash_node.alias("label")
        )
        mapping = Spill(
            candidates.groupBy("node").agg(
                min_by("label", xxhash64("label")).alias("label")
            )
        )
        links = lookup_join(
            links,
            mapping.rows.toDF("low", "one"),
            mapping.count,
            "low",
            spread_by="high",
        )
        links = lookup_join(
            links,
            mapping.rows.toDF("high", "other"),
            mapping.count,
            "high",
            spread_by="low",
        )
        contracted = Spill(
            links.where(col("one") != col("other"))
            .select(
                least("one", "other").alias("low"),
                greatest("one", "other").alias("high"),
            )
            .distinct()
        )
        if remaining is not None:
            remaining.discard()
        mappings.append(mapping)
        remaining, links = contracted, contracted.rows

    last_mapping = mappings.pop()
    labels = last_mapping.rows
    label_count = last_mapping.count
    for mapping in reversed(mappings):
        relabelled = lookup_join(
            mapping.rows,
            labels.toDF("label", "final"),
            label_count,
            "label",
            spread_by="node",
            how="left",
        )
        labels = relabelled.select("node", coalesce("final", "label").alias("label"))
        label_count = mapping.count
    return labels


def message_circles(messages: DataFrame) -> DataFrame:
    """Group users into circles, the connected components of two-way messaging. Unlinked users are singletons.

    ``circle_id`` is the smallest user ID in the circle, and ``links`` counts the user's two-way contacts.
    """
    pairs = Spill(
        _deliveries(messages)
        .groupBy(
            least("sender", "receiver").alias("low"),
            greatest("sender", "receiver").alias("high"),
        )
        .agg((F.min("sender") < F.max("sender")).alias("mutual"))
    ).rows
    users = (
        pairs.select(explode(array("low", "high")).alias("node"), "mutual")
        .groupBy("node")
        .agg(count_if("mutual").alias("links"))
    )
    # Salt the label to avoid skew, as most users tend to be in one component.
    members = Spill(
        users.join(
            connected_components(pairs.where("mutual")), "node", "left"
        ).withColumns({"label": coalesce("label", "node"), "salt": salt("node")})
    ).rows
    circle_window = Window.partitionBy("label")
    circles = members.groupBy("label", "salt").agg(
        F.min(F.min("node")).over(circle_window).alias("circle_id"),
        F.sum(count("*")).over(circle_window).alias("circle_size"),
    )
    return members.join(circles, ["label", "salt"]).select(
        col("node").alias("user_id"), "circle_id", "circle_size", "links"
    )


def _chain_successors(edges: DataFrame) -> DataFrame:
    """Return each ``edge`` that has exactly one successor besides its reverse, with that successor as ``onward``."""
    chain_nodes = Spill(
        edges.groupBy(col("sender").alias("node"))
        .agg(
            F.min("receiver").alias("low"),
            F.max("receiver").alias("high"),
            count("*").alias("exits"),
        )
        .where(col("exits") <= 2)
    )
    incoming_edges = lookup_join(
        edges.toDF("sender", "node"),
        chain_nodes.rows,
        chain_nodes.count,
        "node",
        spread_by="sender",
    )
    next_nodes = array_except(array("low", "high"), array("sender"))
    return incoming_edges.where(size(next_nodes) == 1).select(
        struct("sender", col("node").alias("receiver")).alias("edge"),
        struct(col("node").alias("sender"), next_nodes[0].alias("receiver")).alias(
            "onward"
        ),
    )


def _with_shortcuts(edges: DataFrame) -> DataFrame:
    """Give edges a ``length`` of 1 and add shortcuts of length 2, 4, 8 and so on along chains by pointer doubling."""
    weighted_edges = edges.withColumn("length", lit(1))
    length = 1
    jumps = Spill(_chain_successors(edges))
    # A path twice as long with no repeated edge contains more than `length` jumps, so this terminates on cycles.
    while jumps.count > length:
        doubled = lookup_join(
            jumps.rows,
            jumps.rows.toDF("onward", "further"),
            jumps.count,
            "onward",
            spread_by="edge",
        )
        jumps = Spill(doubled.select("edge", col("further").alias("onward")))
        length = 2 * length
        weighted_edges = weighted_edges.union(
            jumps.rows.select(
                "edge.sender", col("onward.sender").alias("receiver"), lit(length)
            )
        )
    return weighted_edges


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its ``hops`` and nearest ``source`` (smallest on ties).

    Edges are directed from ``sender`` to ``receiver`` and materialized once. Each iteration expands only nodes whose
    path just improved and writes only the paths it improves. Shortcuts traverse a chain of any length in a
    logarithmic number of iterations.
    """

    def select_shortest(paths: DataFrame) -> DataFrame:
        return (
            paths.groupBy("node")
            .agg(F.min(struct("hops", "source")).alias("path"))
            .select("node", "path.*")
        )

    distinct_edges = (
        edges.select("sender", "receiver")
        .where(col("sender") != col("receiver"))
        .distinct()
    )
    weighted_edges = _with_shortcuts(Spill(distinct_edges).rows)
    improved = Spill(
        sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    )
    known_paths = improved.rows
    is_no_better = expr(
        "offer.node = known.node AND (offer.hops, offer.source) >= (known.hops, known.source)"
    )
    while improved.count:
        frontier = improved.rows.withColumnRenamed("node", "sender")
        frontier_edges = lookup_join(
            weighted_edges, frontier, improved.count, "sender", spread_by="receiver"
        )
        candidates = select_shortest(
            frontier_edges.withColumns(
                {"node": col("receiver"), "hops": col("hops") + col("length")}
            )
        )
        improved = Spill(
            candidates.alias("offer").join(
                known_paths.alias("known"), is_no_better, "left_anti"
            )
        )
        known_paths = known_paths.union(improved.rows)
    return select_shortest(known_paths)


def treatment_spillover_hops(
    feed: DataFrame, messages: DataFrame, control: int, treatment: int
) -> DataFrame:
    """Return each control user's distance in message hops from the nearest treated user, and that user's ID.

    Both are null if the control user is unreachable; ``hops`` is 0 for a user who was also treated.
    """
    arm = col("exp_group")
    events = filter_arms(filter_assigned_events(feed), (control, treatment))
    units = Spill(events.select(arm, col("user_id").alias("node")).distinct())
    shortest_paths = nearest_sources(
        _deliveries(messages), units.rows.where(arm == treatment)
    )
    return (
        units.rows.where(arm == control)
        .join(shortest_paths, "node", "left")
        .select(
            col("node").alias("user_id"), "hops", col("source").alias("source_user_id")
        )
    )
