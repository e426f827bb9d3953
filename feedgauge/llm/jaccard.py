"""Exact Jaccard self-join on word shingles using prefix trees, and clustering of the resulting near duplicates.

Prefix filtering: when all sets follow one global order, rarest shingle first, two similar sets must share a shingle
within a short prefix of each (Bayardo, Ma and Srikant, 2007). In the smaller set, that shingle falls within roughly the
first half of the prefix, the part that the set *indexes* (Xiao et al., 2008). The join runs in four steps:

1. Deduplicate identical sets, and prune those with enough globally unique shingles to fill a prefix, which is most.
2. Sort the shingles of each remaining set by exact frequency.
3. Assign each indexed shingle to the block of the first set that indexes it, and each set to the blocks of its
   prefix. Near duplicates share their prefixes, so a set lands in few blocks. Large blocks are split into tiles.
4. For each tile, build a trie from one side and probe it with the other. Emit a match count and a leader per set
   instead of materializing the pairs, then merge the leaders into connected components.

A huge cluster of near duplicates produces a block with a quadratic number of tiles. The first pass therefore compares
only adjacent sides, which connects most of the cluster. The second pass never compares a large component with itself,
and compares it with the rest of its block only where an overlap bound from a pivot set allows a match. This skips only
pairs that are already connected or cannot be similar. Two sets are also not compared in a block where neither indexes
a shingle, which prunes pages that share a template but little else.

Shingles are compared by hash, so two distinct shingles collide with a probability of one in 2**56.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedgauge.cluster import (
    Spill,
    broadcast_if_small,
    salted_join_with_counts,
    lookup_join,
)
from feedgauge.functions.measures import total
from feedgauge.llm.arrays import (
    RangeHasher,
    Words,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from feedgauge.llm.tasks import Batches, lean_memory, map_batches
from feedgauge.llm.text import id_sort_key, filter_by_row_keys, sanitize_text, row_key
from feedgauge.llm.trie import SetTrie
from feedgauge.operators.graph import connected_components

# A token stores the shingle hash in this many low bits and the shingle's frequency class in the high bits.
HASH_BITS = 56
FREQUENCY_CLASSES_PER_DOUBLING = 3

# A block member's kind is a bitmask of these flags. Members that share a flag need not be compared.
PROBE_ONLY_FLAG = 1
HOST_FLAG = 2
CANDIDATE_FLAG = 4
MEMBER_KINDS = range(CANDIDATE_FLAG + PROBE_ONLY_FLAG + 1)

# A side's id is its kind times this value, plus its index among the sides of that kind.
SIDES_PER_KIND = 2**32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``tile_sets`` and ``tile_tokens`` are approximate size limits for each side of a tile. They do not affect results.
    """

    words: int = 5
    percent: int = 80
    tile_sets: int = 256
    tile_tokens: int = 150_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def prefix_length(self, size: Column) -> Column:
        """Return the probe prefix length: one more than the number of shingles that a matching set may lack."""
        return floor(size * (100 - self.percent) / 100) + 1

    def index_length(self, size: Column) -> Column:
        """Return the index prefix length, which assumes that the matching set is at least as large."""
        return floor(size * (100 - self.percent) / (100 + self.percent)) + 1

    def sides(self, num_sets: Column, tokens: Column) -> Column:
        """Return the number of sides needed for the given set count and total token count."""
        return least(
            ceil(greatest(num_sets / self.tile_sets, tokens / self.tile_tokens)),
            num_sets,
        )

    @property
    def screened_share(self) -> float:
        """The fraction of the hash space sampled in step 1, enough to fill a prefix if a text is mostly unique."""
        return min(1.0, 0.08 + 1.2 * (100 - self.percent) / 100)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    words = Words(texts)
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = starts + np.repeat(np.minimum(words.counts, width), counts)
    digests = RangeHasher(
        hash_strings(pc.ascii_lower(words.vocabulary))[words.codes]
    ).of(starts, stops)
    hashes = (digests >> (64 - HASH_BITS)).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = np.diff(hashes, prepend=-1) != 0
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], np.diff(lengths_to_offsets(is_new)[offsets])


def _digest_shingle_sets(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in split_text_batches(batches):
        hashes, sizes = _shingle_sets(batch["text"], similarity.words)
        offsets = lengths_to_offsets(sizes)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        is_sampled = hashes < int(similarity.screened_share * 2**HASH_BITS)
        sampled_hashes = to_list_array(
            hashes[is_sampled], np.diff(lengths_to_offsets(is_sampled)[offsets])
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": sizes,
                "digest": digests,
                "screened": sampled_hashes,
            }
        )


def _shingle_batches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in split_text_batches(batches):
        shingles = to_list_array(*_shingle_sets(batch["text"], similarity.words))
        yield pa.record_batch({"set_id": batch["set_id"], "shingles": shingles})


def _deduplicate_sets(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct set's ``digest``, ``set_id``, ``size``, ``copies`` and ``first`` row.

    ``is_open`` marks the sets that could still match another set.
    """
    unique_shingle_counts = (
        rows.select("row", explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("set_id"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("set_id")
        .agg(count("*").alias("private"))
    )
    sets = rows.groupBy("digest", "size").agg(
        F.min("row").alias("set_id"),
        count("*").alias("copies"),
        F.min(id_sort_key("key")).alias("first"),
    )
    is_candidate = (col("size") > 0) & (
        nvl("private", lit(0)) < similarity.prefix_length(col("size"))
    )
    return (
        sets.join(unique_shingle_counts, "set_id", "left")
        .withColumn("is_open", is_candidate)
        .drop("private")
    )


def _order_tokens_by_frequency(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's ``size``, ``copies`` and the ``tokens`` it shares with other sets, sorted rarest first."""
    set_keys = broadcast_if_small(sets.select("first.key", "set_id"), sets.count())
    set_texts = (
        texts.join(set_keys, "key").select("set_id", "text").dropDuplicates(["set_id"])
    )
    shingled = Spill(
        map_batches(
            set_texts,
            _shingle_batches,
            "set_id long, shingles array<long>",
            similarity=similarity,
        )
    )
    postings = shingled.rows.select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().where(col("count") > 1)
    frequency_class = floor(log2("count") * FREQUENCY_CLASSES_PER_DOUBLING)
    token_sets = Spill(
        salted_join_with_counts(
            postings, shared_shingles, "shingle", "count", spread_by="set_id"
        )
        .groupBy("set_id")
        .agg(
            sort_array(
                collect_list(shiftleft(frequency_class, HASH_BITS) + col("shingle"))
            ).alias("tokens")
        )
        .join(sets.select("set_id", "size", "copies"), "set_id")
    )
    shingled.discard()
    return token_sets.rows


def _assign_blocks(token_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``set_id`` and ``block``, with the set's ``length`` and its blocking tokens as ``starts``.

    ``kind`` records whether the set indexes any of those tokens. A positional filter drops a token if the suffix
    starting at it is too short to match even the smallest set that contains it.
    """
    size, length = col("size"), col("length")
    prefix = F.slice(
        "tokens",
        1,
        greatest(similarity.prefix_length(size) - (size - length), lit(0)).cast("int"),
    )
    postings = (
        token_sets.withColumn("length", F.size("tokens"))
        .select("set_id", length, size, posexplode(prefix).alias("place", "token"))
        .withColumn(
            "indexes", size - length + col("place") < similarity.index_length(size)
        )
    )
    first_indexing_set = F.min(when(col("indexes"), col("set_id")))
    token_blocks = postings.groupBy("token").agg(
        first_indexing_set.alias("block"),
        count("*").alias("holders"),
        F.min(size).alias("smallest"),
    )
    suffix_length = length - col("place")
    percent = similarity.percent
    kind = when(bool_or("indexes"), 0).otherwise(PROBE_ONLY_FLAG)
    return (
        salted_join_with_counts(
            postings,
            token_blocks.dropna().where(col("holders") > 1),
            "token",
            "holders",
            spread_by="set_id",
        )
        .where((100 + percent) * suffix_length >= percent * (size + col("smallest")))
        .groupBy("block", "set_id", "length")
        .agg(collect_list("token").alias("starts"), kind.alias("kind"))
    )


def _with_side_counts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add a ``sides`` array with the number of sides per kind in each member's block."""
    kind_filters = [col("kind") == kind for kind in MEMBER_KINDS]
    side_counts = (
        similarity.sides(count_if(is_kind), total(when(is_kind, col("length"))))
        for is_kind in kind_filters
    )
    blocks = members.groupBy("block").agg(
        count("*").alias("members"), array(*side_counts).alias("sides")
    )
    return salted_join_with_counts(
        members, blocks, "block", "members", spread_by="set_id"
    )


def _assign_tiles(
    members: DataFrame, token_sets: DataFrame, only_neighbours: bool = False
) -> DataFrame:
    """Replicate each member's set and ``label`` to every ``tile`` that pairs its ``side`` with an ``other`` side."""
    kind, side_index = col("kind"), col("place")

    def get_paired_sides(num_sides: Column, other_kind: Column) -> Column:
        first, last = lit(0), num_sides - 1
        if only_neighbours:
            first = greatest(first, side_index - 1)
            last = least(last, side_index + 1)
        side_ids = sequence(
            other_kind * SIDES_PER_KIND + first, other_kind * SIDES_PER_KIND + last
        )
        return when(
            (kind.bitwiseAND(other_kind) == 0) & (num_sides > 0), side_ids
        ).otherwise(array())

    tile = struct(
        "block",
        least("side", "other").alias("low"),
        greatest("side", "other").alias("high"),
    )
    return (
        members.join(token_sets, "set_id")
        .withColumn("place", pmod(xxhash64("set_id"), col("sides")[kind]))
        .withColumn("side", kind * SIDES_PER_KIND + side_index)
        .withColumn("other", explode(flatten(transform("sides", get_paired_sides))))
        .select(
            tile.alias("tile"),
            "side",
            "other",
            "set_id",
            "label",
            "size",
            "copies",
            "tokens",
            "starts",
        )
    )


@lean_memory()
def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each set that has a match in the tile, with its ``label`` and the number of matching rows as ``links``.

    A set's ``leader`` is the label with the lowest ``priority`` value among all sets connected to it.
    """
    tile = tile.sort_by("priority")
    set_ids, labels, sizes, copies, side, other_side = (
        tile[name].to_numpy()
        for name in ("set_id", "label", "size", "copies", "side", "other")
    )
    unique_tokens, ranks = np.unique(
        pc.list_flatten(tile["tokens"]).to_numpy(), return_inverse=True
    )
    sets = np.split(
        ranks, np.cumsum(pc.list_value_length(tile["tokens"]).to_numpy())[:-1]
    )
    is_start_token = np.zeros(len(unique_tokens), bool)
    is_start_token[
        np.searchsorted(unique_tokens, pc.list_flatten(tile["starts"]).to_numpy())
    ] = True

    trie = SetTrie()
    probe_rows = np.flatnonzero(side >= other_side)
    for build_row in np.flatnonzero(side <= other_side):
        trie.insert(build_row, sets[build_row], sizes[build_row])
    link_counts = np.zeros_like(set_ids)
    leaders = labels.copy()
    matches = (
        trie.matches(
            [sets[i] for i in probe_rows], sizes[probe_rows], percent, is_start_token
        )
        if len(probe_rows)
        else ()
    )
    for build_row, hits in matches:
        matched_rows = probe_rows[hits]
        matched_rows = matched_rows[
            (side[matched_rows] != side[build_row]) | (matched_rows > build_row)
        ]
        link_counts[matched_rows] += copies[build_row]
        link_counts[build_row] += copies[matched_rows].sum()
        in_component = np.isin(
            leaders, np.unique(leaders[np.append(matched_rows, build_row)])
        )
        leaders[in_component] = labels[in_component.argmax()]
    return pa.table(
        {"set_id": set_ids, "label": labels, "leader": leaders, "links": link_counts}
    ).filter(link_counts > 0)


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    # Connected components converge on the lowest hash, so choosing leaders the same way merges their sets in one pass.
    grouped = tiles.withColumn("priority", xxhash64("label")).groupBy("tile")
    schema = "set_id long, label long, leader long, links long"
    return Spill(
        grouped.applyInArrow(lambda tile: _join_tile(tile, percent), schema)
    ).rows


def _label_components(matches: DataFrame) -> DataFrame:
    """Map each label or leader in ``matches`` (``set_id``) to its component's representative set (``label``)."""
    return connected_components(
        matches.select("leader", "label").toDF("low", "high")
    ).toDF("set_id", "label")


def _find_multi_component_blocks(
    members: DataFrame, labels: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of blocks with multiple components, adding the component's ``label`` and ``is_large`` flag.

    A component is large within a block if it needs more than one side.
    """
    labelled = members.join(labels, "set_id", "left").withColumn(
        "label", nvl("label", "set_id")
    )
    labelled = Spill(labelled.withColumn("share", struct("block", "label"))).rows
    is_large = similarity.sides(count("*"), F.sum("length")) > 1
    components = labelled.groupBy("block", "share").agg(
        count("*").alias("members"), is_large.alias("is_large")
    )
    mixed_blocks = components.groupBy("block").count().where(col("count") > 1)
    candidates = (
        components.where("is_large")
        .join(mixed_blocks, "block", "left_semi")
        .union(components.where(~col("is_large")))
    )
    return salted_join_with_counts(
        labelled, candidates.drop("block"), "share", "members", "set_id"
    ).drop("share", "members")


def _build_pivot_blocks(
    members: DataFrame, token_sets: DataFrame, percent: int
) -> DataFrame:
    """Build a sub-block per large component, with its members (``HOST_FLAG``) and the candidates that may match them.

    The pivot is the set that labels the component. The overlap between a candidate and a host is at most the
    candidate's overlap with the pivot plus the host's tokens outside the pivot. This bound turns the threshold into a
    ``level`` computed independently for each set: a match requires the candidate's level to be at least the host's.
    """
    large_components = (
        members.where("is_large").select("block", col("label").alias("host")).distinct()
    )
    pivots = Spill(
        large_components.join(
            token_sets.select("set_id", "tokens").toDF("host", "pivot"), "host"
        )
    ).rows
    sets = members.join(token_sets, "set_id")
    pairs = lookup_join(
        sets,
        pivots,
        pivots.agg(total(F.size("pivot"))).first()[0],
        "block",
        spread_by="set_id",
    )

    is_host = col("label") == col("host")
    pivot_overlap = F.size(array_intersect("tokens", "pivot"))
    host_level = percent * col("size") - (100 + percent) * (
        col("length") - pivot_overlap
    )
    candidate_level = (100 + percent) * pivot_overlap - percent * col("size")
    column_updates = {
        "block": struct("block", "host"),
        "kind": col("kind") + when(is_host, HOST_FLAG).otherwise(CANDIDATE_FLAG),
        "level": when(is_host, host_level).otherwise(candidate_level),
    }
    canonical_pairs = pairs.where(~col("is_large") | (col("label") <= col("host")))
    with_levels = Spill(
        canonical_pairs.withColumns(column_updates).select(*members.columns, "level")
    ).rows

    level = col("level")
    is_candidate = col("kind") >= CANDIDATE_FLAG
    bounds = with_levels.groupBy("block").agg(
        F.min(when(~is_candidate, level)).alias("lowest"),
        F.max(when(is_candidate, level)).alias("highest"),
        count("*").alias("members"),
    )
    with_bounds = salted_join_with_counts(
        with_levels, bounds, "block", "members", spread_by="set_id"
    )
    return with_bounds.where(level.between(col("lowest"), col("highest"))).select(
        *members.columns
    )


def _build_remaining_blocks(
    members: DataFrame,
    labels: DataFrame,
    token_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build the pivot blocks and small-component blocks that cover all links between the components in ``labels``."""
    labelled = _find_multi_component_blocks(members, labels, similarity)
    block_without_host = struct("block", lit(None).cast("long").alias("host"))
    small_components = labelled.where(~col("is_large")).withColumn(
        "block", block_without_host
    )
    return _with_side_counts(
        Spill(
            small_components.unionByName(
                _build_pivot_blocks(labelled, token_sets, similarity.percent)
            )
        ).rows,
        similarity,
    )


def _merge_components(labels: DataFrame, matches: DataFrame) -> DataFrame:
    """Update ``labels`` by merging the components that ``matches`` connects, ignoring edges within a component."""
    cross_edges = matches.where(col("leader") != col("label"))
    if cross_edges.isEmpty():
        return labels
    label_map = Spill(_label_components(cross_edges))
    relabelled = lookup_join(
        labels,
        label_map.rows.toDF("label", "final"),
        label_map.count,
        "label",
        spread_by="set_id",
        how="left",
    )
    return (
        relabelled.select("set_id", nvl("final", "label").alias("label"))
        .union(label_map.rows)
        .dropDuplicates(["set_id"])
    )


def _find_linked_sets(
    token_sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return each matched ``set_id`` with its component ``label``, plus its link count if ``every_link`` is set."""
    members = Spill(_assign_blocks(token_sets, similarity)).rows
    # Comparing only adjacent sides is already linear, and using a single kind lets small blocks finish in this pass.
    initial_kind = col("kind") if every_link else lit(0)
    initial_members = members.withColumns(
        {"label": col("set_id"), "own_kind": col("kind"), "kind": initial_kind}
    )
    with_sides = _with_side_counts(initial_members, similarity)
    matches = _join_tiles(
        _assign_tiles(with_sides, token_sets, only_neighbours=not every_link),
        similarity.percent,
    )
    labels = _label_components(matches)
    if every_link:
        return labels.join(
            matches.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id"
        )

    pending_members = (
        with_sides.where(col("sides")[0] > 2)
        .withColumn("kind", col("own_kind"))
        .select(*members.columns)
    )
    if pending_members.isEmpty():
        return labels
    remaining_blocks = _build_remaining_blocks(
        pending_members, labels, token_sets, similarity
    )
    return _merge_components(
        labels,
        _join_tiles(_assign_tiles(remaining_blocks, token_sets), similarity.percent),
    )


def _self_join(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row summaries (``key``, set ``size`` and ``digest``), the distinct sets, and their labels."""
    texts = docs.select(row_key().alias("key"), sanitize_text("text").alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, size long, digest binary, screened array<long>"
    summaries = map_batches(texts, _digest_shingle_sets, schema, similarity=similarity)
    # Materialize the row ids so that they stay stable across retries.
    rows = Spill(summaries.withColumn("row", monotonically_increasing_id())).rows
    sets = Spill(_deduplicate_sets(rows, similarity)).rows
    return (
        rows,
        sets,
        _find_linked_sets(
            _order_tokens_by_frequency(texts, sets.where("is_open"), similarity),
            similarity,
            every_link,
        ),
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return each row's ``key``, set ``size`` and ``copies``, and its component's representative key as ``head``."""
    rows, sets, labels = _self_join(docs, similarity, every_link)
    linked_sets = Spill(labels.join(sets.select("set_id", "first"), "set_id")).rows
    representatives = linked_sets.groupBy("label").agg(
        F.min("first").alias("head"), count("*").alias("sets")
    )
    labelled = sets.join(
        salted_join_with_counts(
            linked_sets.drop("first"), representatives, "label", "sets", "set_id"
        ),
        "set_id",
        "left",
    )
    representative_key = when(col("size") == 0, col("key")).otherwise(
        nvl("head", "first").key
    )
    members = salted_join_with_counts(
        rows.select("key", "digest", "row"),
        labelled,
        "digest",
        "copies",
        spread_by="row",
    )
    return members.withColumn("head", representative_key)


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``count_links`` adds ``n_links``. This requires every comparison, even in a huge cluster of distinct near duplicates.

    Words are compared after ASCII lowercasing. A text shorter than a shingle counts as one shingle, and a text that is
    null or has no words matches nothing. Every row is a document, so duplicate rows are linked to each other. A row
    with a null id is linked like any other but never supplies the component id. Long texts are not truncated, and the
    threshold is inclusive. Other columns are ignored, and empty input produces empty output.
    """
    columns = [
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("head.doc_id").alias("component_id"),
    ]
    if count_links:
        link_count = nvl("links", lit(0)) + col("copies") - 1
        columns.append(when(col("size") == 0, 0).otherwise(link_count).alias("n_links"))
    return _assign_components(docs, similarity, count_links).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single row, the one with the smallest id, from each of the ``jaccard_components``, with all its columns."""
    rows, sets, labels = _self_join(docs, similarity, every_link=False)
    labelled = sets.where(col("size") > 0).join(labels, "set_id", "left")
    representatives = labelled.groupBy(nvl("label", "set_id")).agg(
        F.min("first").key.alias("key")
    )
    return filter_by_row_keys(
        docs,
        representatives.select("key").union(rows.where(col("size") == 0).select("key")),
        rows.select("key"),
    )
