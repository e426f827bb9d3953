"""Texts as NumPy arrays, for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on about this much text at a time, which bounds its memory. A longer document is taken alone.
SLICE_BYTES = 4 << 20

# The golden ratio's fraction in 64 bits, and the multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into ``(first, stop)`` runs whose sizes add up to at most ``limit``, or that hold one item."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        stop = max(
            first + 1,
            int(np.searchsorted(ends, ends[first] - sizes[first] + limit, "right")),
        )
        yield first, stop
        first = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of ``text``, which must not be null."""
    for batch in batches:
        for first, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(first, stop - first)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit integers in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of strings, end to end, and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of strings, end to end, and the length of each string."""
    joined = to_utf8_buffer(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of ``values`` between two ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class Words:
    """The words of some texts, which are the runs of anything but ASCII white space.

    ``starts`` and ``ends`` are positions in ``data``, the bytes of all texts. ``counts`` has the number of words in
    each text, and ``offsets`` the number before it. After an ASCII letter, a ``detached`` byte starts a new word.
    """

    def __init__(self, texts: pa.Array, detached: bytes = b"") -> None:
        self.data, self.text_offsets = to_utf8_buffer(texts)
        self._in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        inside = np.concatenate(([False], self._in_word, [False]))
        apart = inside[1:] != inside[:-1]
        apart[self.text_offsets] = True
        for mark in detached:
            before = np.flatnonzero(self.data[1:] == mark)
            apart[before[(self.data[before] | 32) - np.uint8(ord("a")) < 26] + 1] = True
        self.starts = np.flatnonzero(apart & inside[1:])
        self.ends = np.flatnonzero(apart & inside[:-1])
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        return to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words. Work that depends only on a word is done once for each of these."""
        return self._dictionary.dictionary.view(pa.string())

    @property
    def codes(self) -> np.ndarray:
        """Each word's place in the ``vocabulary``."""
        return self._dictionary.indices.to_numpy()

    def characters_before(self, positions: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Turn positions in ``data`` into counts of code points from the start of the ``texts`` they are in."""
        continuations = np.flatnonzero(self.data >> 6 == 2)
        starts = self.text_offsets[texts]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )


class RangeHasher:
    """A 64-bit digest of any run of a sequence of hashes, in constant time and whatever its position."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(hashes * powers))
        )

    def of(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[stops] - self._sums[firsts]) * self._inverse_powers[firsts]
        )
