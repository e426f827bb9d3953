"""Token shard file format, based on a wavelet matrix (Claude et al., 2015).

Bit plane 0 holds the most significant bit of every token. The tokens are then stably partitioned by that bit, zeros
first, and the next plane holds their next bit. Tracing a position through the planes yields its token, and all
occurrences of a token end up contiguous, so every query reduces to rank and select operations on the planes.

A file has the following sections, with all integers stored as 64-bit little-endian:

1. the bit planes, split into blocks that are compressed independently with Zstandard;
2. the directory: each block's offset and the end offset, then each plane's popcount before each block and in total;
3. the document metadata: lengths, ids, and a null flag for each id;
4. the ``TRAILER``.

A lookup reads the directory and only the blocks that contain the requested positions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from feedgauge.llm.arrays import lengths_to_offsets

MAGIC = b"WAVEMAT1"

# Token count, document count, plane count, bits per block, directory offset, and magic bytes.
TRAILER = struct.Struct("<5q8s")

BLOCK_BITS = 1 << 18
CODEC = "zstd"


def _planes(ids: np.ndarray) -> Iterator[np.ndarray]:
    max_id = int(ids.max())
    ids = ids.astype(np.min_scalar_type(max_id))
    for shift in reversed(range(max(1, max_id.bit_length()))):
        bits = ids & (1 << shift) != 0
        yield bits
        ids = np.concatenate((ids.compress(~bits), ids.compress(bits)))


def write_shard(
    stream: pa.NativeFile,
    ids: np.ndarray,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> None:
    """Write a shard of token ``ids`` for the documents given by ``doc_ids`` and ``lengths``. ``ids`` must not be empty."""
    block_sizes, ones_before = [], []
    for bits in _planes(ids):
        blocks = [
            bits[start : start + block_bits]
            for start in range(0, len(bits), block_bits)
        ]
        block_sizes += [
            stream.write(pa.compress(np.packbits(block, bitorder="little"), CODEC))
            for block in blocks
        ]
        ones_before.append(
            lengths_to_offsets([np.count_nonzero(block) for block in blocks])
        )
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    for values in (
        lengths_to_offsets(block_sizes),
        *ones_before,
        lengths,
        doc_ids.fill_null(0).to_numpy(),
        null_mask,
    ):
        stream.write(values.astype("<i8").tobytes())
    stream.write(
        TRAILER.pack(
            len(ids),
            len(lengths),
            len(ones_before),
            block_bits,
            sum(block_sizes),
            MAGIC,
        )
    )


class Shard:
    """Reader for a token shard. Positions are token offsets from the start of the shard."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer = file.read_at(TRAILER.size, max(0, file.size() - TRAILER.size))
        if len(trailer) < TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        self.size, self._documents, self._planes, self._block_bits, offset, _ = (
            TRAILER.unpack(trailer)
        )
        self._blocks = -(-self.size // self._block_bits)
        self._offsets = self._numbers(offset, self._planes * self._blocks + 1)
        offset += self._offsets.nbytes
        self._ones_before = self._numbers(
            offset, self._planes * (self._blocks + 1)
        ).reshape(self._planes, -1)
        self._zeros = self.size - self._ones_before[:, -1]
        self._documents_at = offset + self._ones_before.nbytes

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the id and token count of each document."""
        lengths, doc_ids, null_mask = self._numbers(
            self._documents_at, 3 * self._documents
        ).reshape(3, -1)
        return pa.array(doc_ids, mask=null_mask != 0), lengths

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting the stable partitions, from the last plane to the first."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << self._planes) - 1))
        for shift, plane in enumerate(reversed(range(self._planes))):
            bits = np.concatenate(
                [self._bits(plane, block) for block in range(self._blocks)]
            )
            reordered = np.empty_like(ids)
            reordered[np.flatnonzero(~bits)] = ids[: self._zeros[plane]]
            reordered[np.flatnonzero(bits)] = ids[self._zeros[plane] :] | (1 << shift)
            ids = reordered
        return ids.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            rank, next_rank = self._rank(plane, np.stack((positions, positions + 1)))
            ids = 2 * ids + next_rank - rank
            positions = np.where(
                next_rank > rank, self._zeros[plane] + rank, positions - rank
            )
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in the range ``[start, stop)``."""
        low, high = self._descend(token, start, self.size if stop is None else stop)
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, 0, self.size))
        for shift, plane in enumerate(reversed(range(self._planes))):
            bit = token >> shift & 1
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def _descend(self, token: int, start: int, stop: int) -> np.ndarray:
        """Map the token's occurrences in ``[start, stop)`` to their contiguous range after the last plane."""
        bounds = np.array([start, stop] if 0 <= token < 1 << self._planes else [0, 0])
        for plane in range(self._planes):
            ones = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ones
                if token >> (self._planes - 1 - plane) & 1
                else bounds - ones
            )
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, self._block_bits)
        ones = self._ones_before[plane, blocks]
        for block in np.unique(blocks[bit_offsets > 0]):
            in_block = blocks == block
            packed = np.append(self._packed(plane, block), np.uint8(0))
            byte, bit = np.divmod(bit_offsets[in_block], 8)
            ones[in_block] += lengths_to_offsets(np.bitwise_count(packed))[
                byte
            ] + np.bitwise_count(packed[byte] & ((1 << bit) - 1))
        return ones

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self._ones_before[plane, :-1]
        block_ranks = ones if bit else np.arange(self._blocks) * self._block_bits - ones
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        positions = blocks * self._block_bits
        for block in np.unique(blocks):
            in_block = blocks == block
            positions[in_block] += np.flatnonzero(self._bits(plane, block) == bit)[
                ranks[in_block] - block_ranks[block]
            ]
        return positions

    def _length(self, block: int) -> int:
        return int(min(self._block_bits, self.size - block * self._block_bits))

    def _packed(self, plane: int, block: int) -> np.ndarray:
        start, stop = self._offsets[plane * self._blocks + block :][:2].tolist()
        compressed = self._file.read_at(stop - start, start)
        return np.frombuffer(
            pa.decompress(compressed, (self._length(block) + 7) // 8, CODEC), np.uint8
        )

    def _bits(self, plane: int, block: int) -> np.ndarray:
        return np.unpackbits(
            self._packed(plane, block), count=self._length(block), bitorder="little"
        ).view(bool)

    def _numbers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, offset), "<i8")
