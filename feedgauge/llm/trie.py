"""A prefix tree of sorted sets for Jaccard similarity joins, traversed by a whole batch of probe sets at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from feedgauge.llm.arrays import lengths_to_run_ids


@dataclass
class _Node:
    """A node whose ``edge`` tokens are shared by all sets in its subtree. ``depth`` is the prefix length, edge included."""

    edge: np.ndarray
    depth: int
    smallest_size: int
    greatest_depth: int
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[tuple[int, int]] = field(default_factory=list)


class SetTrie:
    """A compressed trie of sets, each given as zero-based token ids in ascending order.

    Tokens unique to one set may be omitted on insert, but must still be counted in its ``size``.
    """

    def __init__(self) -> None:
        self._root = _Node(np.zeros(0, np.int64), 0, 0, 0)

    def insert(self, label: int, tokens: np.ndarray, size: int) -> None:
        node = self._root
        while node.depth < len(tokens):
            suffix = tokens[node.depth :]
            child = node.children.setdefault(
                suffix[0], _Node(suffix, len(tokens), size, len(tokens))
            )
            min_len = min(len(suffix), len(child.edge))
            mismatches = np.flatnonzero(suffix[:min_len] != child.edge[:min_len])
            prefix_len = mismatches[0] if len(mismatches) else min_len
            if prefix_len < len(child.edge):
                child.edge, subtree = child.edge[prefix_len:], child
                child = _Node(
                    suffix[:prefix_len],
                    node.depth + prefix_len,
                    subtree.smallest_size,
                    subtree.greatest_depth,
                )
                child.children[subtree.edge[0]], node.children[suffix[0]] = (
                    subtree,
                    child,
                )
            child.smallest_size = min(child.smallest_size, size)
            child.greatest_depth = max(child.greatest_depth, len(tokens))
            node = child
        node.ending.append((label, size))

    def matches(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold_pct: int,
        start_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched set's label with the indices of the probes whose Jaccard similarity meets ``threshold_pct``.

        A probe's overlap with a prefix is computed once for all sets that share it. The probe is pruned from a subtree
        as soon as either has too few tokens left to meet the threshold. It is also pruned if the first common token is
        not set in ``start_mask``, so a join can be partitioned across several tries without producing duplicate pairs.
        """
        lengths = np.array([len(probe) for probe in probes])
        tokens = np.concatenate(probes)
        vocab_size = len(start_mask)
        ends = np.cumsum(lengths)
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[tokens, lengths_to_run_ids(lengths)] = True
        sorted_keys = lengths_to_run_ids(lengths) * vocab_size + tokens

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + threshold_pct) * overlap >= threshold_pct * (
                sizes[active] + size
            )

        probe_ids = np.arange(len(probes))
        stack = [
            (child, probe_ids, np.zeros_like(probe_ids))
            for child in self._root.children.values()
        ]
        while stack:
            node, active, parent_overlap = stack.pop()
            hits = membership[node.edge][:, active]
            overlap = parent_overlap + hits.sum(axis=0)
            in_partition = (
                (parent_overlap > 0)
                | (overlap == 0)
                | start_mask[node.edge[hits.argmax(axis=0)]]
            )
            remaining = ends[active] - np.searchsorted(
                sorted_keys, active * vocab_size + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                remaining, node.greatest_depth - node.depth
            )
            is_candidate = in_partition & meets_threshold(
                max_overlap, active, node.smallest_size
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                stack += [(child, active, overlap) for child in node.children.values()]
                for label, size in node.ending:
                    if len(matched := active[meets_threshold(overlap, active, size)]):
                        yield label, matched
