"""Fuzzy fingerprints that are robust to edits, using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last few bytes determines piece boundaries, so an edit only affects nearby boundaries. Each
piece contributes one character to a signature, and the edit distance between two signatures estimates how much their
texts differ.

The block size is the expected piece length. It grows with the text to keep signatures short. The fingerprint format
is ``block size:signature:signature at twice that size``, so texts with adjacent block sizes can still be compared.
No shuffle is required, and fingerprints are compared with DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    levenshtein,
    lit,
    split_part,
    when,
)

from feedgauge.llm.arrays import (
    to_binary_array,
    chunk_by_size,
    to_utf8_buffer,
    lengths_to_run_ids,
    mix64,
)
from feedgauge.llm.tasks import lean_memory, ship_library
from feedgauge.llm.text import sanitize_text

# Each piece is encoded as one Base64 character.
BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)

HASH_BITS = 32

# Bytes of text per batch, sized so that the rolling hashes fit in the CPU cache.
HASH_BATCH_BYTES = 1 << 18

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


@dataclass(frozen=True)
class FingerprintConfig:
    """Fingerprint settings. The rolling hash covers ``window`` bytes, and block sizes double from ``smallest_block``.

    Each text uses the smallest block size expected to yield at most ``pieces`` pieces. If a repetitive text yields far
    fewer, its block size is halved. The count is capped at twice ``pieces``, with the last piece covering the remainder.
    """

    window: int = 7
    smallest_block: int = 3
    pieces: int = 96

    def __post_init__(self) -> None:
        if (
            not 1 <= self.window <= HASH_BITS
            or self.smallest_block < 1
            or self.pieces < 1
        ):
            raise ValueError(
                f"the window must have 1 to {HASH_BITS} bytes, and the other settings be positive"
            )

    @property
    def fewest_pieces(self) -> int:
        return self.pieces // 6

    @property
    def most_pieces(self) -> int:
        return 2 * self.pieces

    def block_sizes(self, lengths: np.ndarray) -> np.ndarray:
        sizes = self.smallest_block << np.arange(HASH_BITS)
        return sizes[np.searchsorted(sizes * self.pieces, lengths)]


def _rolling_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the cyclic polynomial hash (Cohen, 1997) of the ``window`` bytes ending at each position."""
    byte_hashes = _BYTE_HASHES[data]
    hashes = byte_hashes.copy()
    for lag in range(1, window):
        hashes[lag:] ^= (byte_hashes[:-lag] << lag) | (
            byte_hashes[:-lag] >> (HASH_BITS - lag)
        )
    return hashes


def _boundary_threshold(block_sizes: np.ndarray) -> np.ndarray:
    """Return the largest rolling hash that ends a piece. A boundary therefore also holds at all smaller block sizes."""
    return ((2**HASH_BITS - 1) // block_sizes).astype(np.uint32)


class _HashedTexts:
    """The concatenated bytes of a batch of texts, with their rolling hashes."""

    def __init__(self, texts: pa.Array, settings: FingerprintConfig) -> None:
        self._data, self._offsets = to_utf8_buffer(texts)
        self._lengths = np.diff(self._offsets)
        self._settings = settings
        self._hashes = _rolling_hashes(self._data, settings.window)

    def fingerprints(self) -> pa.Array:
        block_sizes = self._settings.block_sizes(self._lengths)
        while True:
            ends = self._piece_ends(block_sizes)
            too_few_pieces = (
                np.diff(np.searchsorted(ends, self._offsets))
                < self._settings.fewest_pieces
            )
            too_coarse = too_few_pieces & (block_sizes > self._settings.smallest_block)
            if not too_coarse.any():
                break
            block_sizes[too_coarse] //= 2
        signatures = self._signatures(ends), self._signatures(
            self._piece_ends(2 * block_sizes)
        )
        return pc.binary_join_element_wise(
            pa.array(block_sizes).cast(pa.string()), *signatures, ":"
        )

    def _piece_ends(self, block_sizes: np.ndarray) -> np.ndarray:
        """Return 0 and the end offset of every piece, ignoring hash windows that overlap a previous text."""
        ends = (
            np.flatnonzero(
                self._hashes
                <= np.repeat(_boundary_threshold(block_sizes), self._lengths)
            )
            + 1
        )
        text_starts = self._offsets[np.searchsorted(self._offsets, ends) - 1]
        ends = ends[ends - text_starts >= self._settings.window]
        piece_offsets = np.searchsorted(ends, self._offsets, "right")
        ordinals = (
            np.arange(len(ends))
            - piece_offsets[lengths_to_run_ids(np.diff(piece_offsets))]
        )
        return np.union1d(
            ends[ordinals < self._settings.most_pieces - 1], self._offsets
        )

    def _signatures(self, ends: np.ndarray) -> pa.Array:
        data = self._data.tobytes()
        digests = (
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in pairwise(ends.tolist())
        )
        chars = BASE64_ALPHABET[
            np.fromiter(digests, np.uint64, len(ends) - 1) % len(BASE64_ALPHABET)
        ]
        return to_binary_array(chars, np.searchsorted(ends, self._offsets)).view(
            pa.string()
        )


def compute_fingerprints(
    texts: pa.Array, settings: FingerprintConfig = FingerprintConfig()
) -> pa.Array:
    """Compute the fingerprint of each text in an Arrow array, which must not contain nulls."""
    slices = chunk_by_size(pc.binary_length(texts).to_numpy(), HASH_BATCH_BYTES)
    chunks = [
        _HashedTexts(texts[start:stop], settings).fingerprints()
        for start, stop in slices
    ]
    return pa.chunked_array(chunks, pa.string()).combine_chunks()


def with_fingerprint(
    docs: DataFrame,
    text: Column | str = "text",
    name: str = "fingerprint",
    settings: FingerprintConfig = FingerprintConfig(),
) -> DataFrame:
    """Add or replace the column ``name`` with the fingerprint of ``text``, preserving all other columns.

    A fingerprint depends only on the text's UTF-8 bytes, so duplicate rows and identical texts get the same value.
    Null text is treated as empty and produces empty signatures. Very long texts are hashed in full, although
    signatures never exceed ``most_pieces`` characters. Empty input returns no rows.
    """

    @arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with lean_memory():
            for texts in batches:
                yield compute_fingerprints(texts, settings)

    ship_library(docs.sparkSession)
    return docs.withColumn(name, fingerprint(sanitize_text(text)))


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return 1 minus the edit distance between two fingerprints' signatures, normalized by the longer signature.

    Uses the smallest common block size, or returns 0 if there is none. Identical texts score 1, a text retaining two
    thirds of another about 0.65, and unrelated texts rarely above 0.1. Returns null if either input is null.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        [split_part(fingerprint, lit(":"), lit(part)) for part in (1, 2, 3)]
        for fingerprint in (left, right)
    )
    size_ratio = left_size.cast("long") / right_size.cast("long")
    return (
        when(size_ratio == 1, _edit_similarity(left_fine, right_fine))
        .when(size_ratio == 2, _edit_similarity(left_fine, right_coarse))
        .when(size_ratio == 0.5, _edit_similarity(left_coarse, right_fine))
        .when(size_ratio.isNotNull(), 0.0)
    )
