"""Detect and collapse periodic runs (tandem repeats) of words, as found in spam, menus and looping model output.

In a run of period ``q``, at least ``q`` consecutive words match the words ``q`` positions later. If the text is split
into blocks of at most ``q / 2`` words, that match contains a full block. For each block width 2, 4, 8 and so on:

1. A convolution finds each block's exact matches in the window two to four block widths ahead.
   Blocks containing a word that does not recur by the end of that window are skipped.
2. The distance to a match is a candidate period. Consecutive blocks with the same period form a seed.
3. Each seed is extended in both directions while its period holds, then filtered by minimum length.

Multiples of a period yield the same span, which is reported once with the smallest period. No step relies on hashing,
and a text of ``n`` words takes O(n polylog n) time, even if all its words are identical.
No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, struct, transform

from feedgauge.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    split_text_batches,
)
from feedgauge.llm.convolution import occurrences
from feedgauge.llm.tasks import Batches, map_batches
from feedgauge.llm.text import select_id_and_text

MIN_WORDS = 12

# Batch sizes within a task: bytes of text per search, and total words across the blocks of one convolution.
SEARCH_BATCH_BYTES = 1 << 20
CONVOLUTION_BATCH_WORDS = 1 << 13

INT64_MAX = np.iinfo(np.int64).max

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, dropped_words long, text string"


def _iter_scales(min_words: int, max_text_words: int) -> Iterator[tuple[int, range]]:
    """Yield each block width and its periods. Short periods match for half of ``min_words``, so they share a width."""
    width = 1 << (((min_words + 3) // 4).bit_length() - 1)
    min_period = 1
    while min_period <= max_text_words // 2:
        yield width, range(min_period, 4 * width - 1)
        width, min_period = 2 * width, 4 * width - 1


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one ``[start, stop)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _common_prefix_lengths(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, capped at ``width - 1`` words.

    Uses prefix doubling (Karp, Miller and Rosenberg, 1972): spans of 1, 2, 4 and more words near those positions are
    ranked by content, so each pair takes one comparison per level.
    """
    starts = np.concatenate((left, right))
    positions = np.flatnonzero(
        _coverage_mask(len(codes), starts, np.minimum(starts + width, len(codes)))
    )
    left = np.searchsorted(positions, left)
    right = np.searchsorted(positions, right)
    ranks = [codes[positions]]
    while (step := 1 << (len(ranks) - 1)) < width // 2:
        pairs = ranks[-1].astype(np.int64) << 32 | np.roll(ranks[-1], -step)
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    lengths = np.zeros_like(left)
    for level in reversed(range(width.bit_length() - 1)):
        lengths += (
            ranks[level][left + lengths] == ranks[level][right + lengths]
        ) << level
    return lengths


class _WordSequence:
    """The concatenated word codes of a batch of texts, with a unique sentinel on either side of each text."""

    def __init__(self, words: Words) -> None:
        text_indices = lengths_to_run_ids(words.counts)
        positions = np.arange(len(text_indices)) + text_indices + 1
        self.borders = words.offsets + np.arange(len(words.offsets))
        self._codes = np.empty(self.borders[-1] + 1, np.int32)
        self._codes[positions] = words.codes
        self._codes[self.borders] = len(words.vocabulary) + np.arange(len(self.borders))

        sorted_keys = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(text_indices))
        )
        word_indices = sorted_keys & (2**32 - 1)
        recurs = (np.diff(sorted_keys >> 32) == 0) & (
            np.diff(text_indices[word_indices]) == 0
        )
        self._until_again = np.full(len(self._codes), INT64_MAX)
        self._until_again[positions[word_indices[:-1][recurs]]] = np.diff(word_indices)[
            recurs
        ]

    def runs(self, min_words: int) -> np.ndarray:
        """Return the starts, lengths and periods of all runs, sorted by start and period."""
        spans_by_scale = [np.zeros((3, 0), np.int64)]
        for width, periods in _iter_scales(
            min_words, int(np.diff(self.borders).max()) - 1
        ):
            if len(blocks := self._recurring_blocks(width, periods)):
                spans = self._extended(*self._seeds(blocks, width, periods), width)
                spans_by_scale.append(
                    spans[:, spans[1] >= np.maximum(min_words, 2 * spans[2])]
                )
        spans = np.concatenate(spans_by_scale, axis=1)
        spans = spans[:, np.lexsort((spans[2], spans[0]))]
        return spans[
            :, np.sort(np.unique(spans[0] << 32 | spans[1], return_index=True)[1])
        ]

    def _recurring_blocks(self, width: int, periods: range) -> np.ndarray:
        """Return the start positions of blocks whose words all recur within the longest period."""
        recurs = self._until_again[: len(self._codes) // width * width] < periods.stop
        return np.flatnonzero(recurs.reshape(-1, width).all(axis=1)) * width

    def _seeds(
        self, blocks: np.ndarray, width: int, periods: range
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and match distance of each chain of consecutive blocks matching at the same distance."""
        block_offsets = np.arange(width)[:, None]
        window_offsets = np.arange(periods.start, periods.stop + width - 1)[:, None]
        batch_size = max(1, CONVOLUTION_BATCH_WORDS // width)
        matches = []
        for starts in np.split(blocks, range(batch_size, len(blocks), batch_size)):
            windows = self._codes.take(starts + window_offsets, mode="clip")
            shifts, block_indices = occurrences(
                self._codes[starts + block_offsets], windows
            )
            matches.append((periods.start + shifts) << 32 | starts[block_indices])
        sorted_matches = np.sort(np.concatenate(matches))
        is_seed_start = np.diff(sorted_matches, prepend=0) != width
        distances, starts = np.divmod(sorted_matches, 2**32)
        return (
            starts[is_seed_start],
            starts[np.roll(is_seed_start, -1)] + width,
            distances[is_seed_start],
        )

    def _extended(
        self, starts: np.ndarray, stops: np.ndarray, periods: np.ndarray, width: int
    ) -> np.ndarray:
        """Extend seeds to maximal periodic spans. Adjacent blocks did not match, so each side grows by under a block."""
        reversed_starts = len(self._codes) - starts
        before = _common_prefix_lengths(
            self._codes[::-1], reversed_starts, reversed_starts - periods, width
        )
        after = _common_prefix_lengths(self._codes, stops, stops + periods, width)
        return np.stack(
            (starts - before, before + stops - starts + after + periods, periods)
        )


def collapse_batch(batch: pa.RecordBatch, min_words: int = MIN_WORDS) -> pa.RecordBatch:
    """Apply ``collapse_runs`` logic to one Arrow batch, which must be non-empty and contain no null text."""
    words = Words(batch["text"])
    sequence = _WordSequence(words)
    starts, lengths, periods = sequence.runs(min_words)
    text_indices = np.searchsorted(sequence.borders, starts) - 1
    first_word_indices = starts - text_indices - 1
    keep_mask = ~_coverage_mask(
        len(words.starts), first_word_indices + periods, first_word_indices + lengths
    )
    kept_counts = np.diff(lengths_to_offsets(keep_mask)[words.offsets])
    runs = pa.StructArray.from_arrays(
        [first_word_indices - words.offsets[text_indices], lengths, periods],
        _RUN_FIELDS,
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "runs": to_list_array(
                runs, np.bincount(text_indices, minlength=len(batch))
            ),
            "dropped_words": words.counts - kept_counts,
            "text": pc.binary_join(
                to_list_array(
                    words.vocabulary.take(words.codes[keep_mask]), kept_counts
                ),
                " ",
            ),
        }
    )


def _collapse_batches(batches: Batches, min_words: int) -> Batches:
    for batch in split_text_batches(batches, SEARCH_BATCH_BYTES):
        yield collapse_batch(batch, min_words)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse periodic runs, returning each row's ``doc_id``, ``runs``, ``dropped_words`` count and remaining ``text``.

    A run is a maximal span of ``length`` words beginning at the zero-based word index ``start``. It is at least twice
    as long as its smallest ``period`` and has at least ``min_words`` words. Runs may overlap or be nested, and are
    sorted by start, then period. Words are compared exactly. A word is dropped if it falls after the first period of
    any run containing it, and the remaining words are joined by single spaces.

    Text that is null or has no words yields an empty string and no runs. Very long texts are searched in full, for
    periods of up to half their length. Rows are processed independently, including duplicates and rows with a null
    id. Other columns are ignored, and empty input gives empty output.
    """
    if min_words < 2:
        raise ValueError("a run needs at least two words")
    return map_batches(
        select_id_and_text(docs), _collapse_batches, _RESULT_SCHEMA, min_words=min_words
    )


def longest_run(runs: Column | str = "runs") -> Column:
    """Return a row's longest run, or null if it has none. Ties are broken by earliest start, then shortest period."""
    return array_min(
        transform(runs, lambda run: struct(-run["length"], run.alias("run")))
    ).run
