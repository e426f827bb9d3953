"""Character n-gram features that the classifiers use to score out-of-vocabulary words."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from feedgauge.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, lengths_to_run_ids

# Padding added before and after every word. It never occurs inside a word.
WORD_BOUNDARY = ord(" ")


def hash_char_ngrams(
    code_points: np.ndarray, lengths: np.ndarray, orders: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the 64-bit hash and word index of every n-gram, sorted by word index.

    The high bits of each hash are the well-mixed ones.
    """
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(
        code_points, np.concatenate((offsets[:-1], offsets[1:])), WORD_BOUNDARY
    ).astype(np.uint64)
    word_indices = lengths_to_run_ids(lengths + 2)
    hashes = np.ones(len(padded) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] + padded[order - 1 :]) * np.uint64(GOLDEN_GAMMA)
        if order in orders:
            is_within_word = word_indices[: len(hashes)] == word_indices[order - 1 :]
            yield hashes.compress(is_within_word), word_indices[order - 1 :].compress(
                is_within_word
            )


def sum_by_word(
    table: np.ndarray, row_indices: np.ndarray, word_indices: np.ndarray, num_words: int
) -> np.ndarray:
    """Sum the ``table`` rows at ``row_indices`` by word index, returning ``num_words`` rows."""
    return np.stack(
        [
            np.bincount(word_indices, column[row_indices], num_words)
            for column in table.T
        ],
        axis=1,
    ).astype(table.dtype)
