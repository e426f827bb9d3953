"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece belongs to size class ``k`` if it is longer than ``capacity / (k + 1)`` and at most ``capacity / k``. A sequence
of class ``k`` holds exactly ``k`` pieces, so one counter per class is enough to place every piece. Workers need no
coordination and there is no shuffle. As in the published algorithm, pieces that are too short for the last class are
packed with next-fit.

An unsplit piece can waste up to half of its slot, so documents are split at slot sizes until the remainder nearly fills
its own slot. Pieces in sequences that a worker cannot complete are repacked with the short pieces.

A sequence that contains the same piece twice teaches a model to copy, so duplicates of a document open additional
sequences in their size class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from feedgauge.llm.arrays import lengths_to_offsets, split_text_batches
from feedgauge.llm.tasks import Batches, map_batches
from feedgauge.llm.text import select_id_and_text
from feedgauge.llm.tokens import Vocabulary

ID_BYTES = 4

# A sequence id stores the partition id in the high bits and a counter in this many low bits.
COUNTER_BITS = 32

# Bytes of text per packing batch. The resulting words, token ids and pieces take over ten times as much memory.
PACK_BATCH_BYTES = 1 << 20

# Limit on open sequences per size class. Up to this many copies of a piece are guaranteed separate sequences.
MAX_OPEN_SEQUENCES = 8

_INTEGER_FIELDS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_FIELDS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence ``capacity`` in tokens, number of size ``classes``, and unused tokens allowed per slot.

    The last is ``slack``. If it is at least half the capacity, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    classes: int = 16
    slack: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and slack must not be negative"
            )

    def size_class(self, length: int) -> int | None:
        """Return how many pieces of this length fit in a sequence, or None if it is too short for any size class."""
        num_pieces = self.capacity // length
        return num_pieces if num_pieces <= self.classes else None

    def cut(self, num_tokens: int) -> Iterator[tuple[int, int]]:
        """Split a document into pieces, yielding the start and length of each."""
        start = 0
        while start < num_tokens:
            length = min(num_tokens - start, self.capacity)
            size_class = self.size_class(length)
            if size_class and self.capacity // size_class - length > self.slack:
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(eq=False)
class _Sequence:
    pieces: list[Piece] = field(default_factory=list)
    tokens: int = 0


class _BinPacker:
    """Tracks a worker's open sequences. Without duplicates, there is one per size class and one for short pieces."""

    def __init__(self, layout: PackingConfig, first_id: int) -> None:
        self._layout = layout
        self._sequence_ids = count(first_id)
        self._open: dict[int | None, list[_Sequence]] = defaultdict(list)
        self._placed: list[tuple] = []

    def add(self, piece: Piece) -> None:
        self._place(piece, self._layout.size_class(piece.length))

    def finish(self) -> None:
        incomplete = [
            sequence
            for size_class, sequences in self._open.items()
            if size_class
            for sequence in sequences
        ]
        for piece in sorted(
            (piece for sequence in incomplete for piece in sequence.pieces),
            key=lambda piece: piece.length,
        ):
            self._place(piece, None)
        for sequence in list(self._open[None]):
            self._close(sequence, None)

    def drain(self) -> Batches:
        """Yield the pieces of all sequences closed since the last call."""
        rows, self._placed = self._placed, []
        if rows:
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
            )

    def _place(self, piece: Piece, size_class: int | None) -> None:
        """Add a piece to an open sequence. Size-class sequences close on piece count; only next-fit ones can overflow."""
        while (
            sequence := self._without(piece, size_class)
        ).tokens + piece.length > self._layout.capacity:
            self._close(sequence, size_class)
        sequence.pieces.append(piece)
        sequence.tokens += piece.length
        if len(sequence.pieces) == size_class:
            self._close(sequence, size_class)

    def _without(self, piece: Piece, size_class: int | None) -> _Sequence:
        sequences = self._open[size_class]
        for sequence in sequences:
            if piece not in sequence.pieces:
                return sequence
        if len(sequences) < MAX_OPEN_SEQUENCES:
            sequences.append(_Sequence())
        return sequences[-1]

    def _close(self, sequence: _Sequence, size_class: int | None) -> None:
        self._open[size_class].remove(sequence)
        sequence_id, offset = next(self._sequence_ids), 0
        for piece in sequence.pieces:
            self._placed.append(
                (*piece[:-1], sequence_id, offset, size_class, piece.ids)
            )
            offset += piece.length


def _pack_batches(
    batches: Batches, vocabulary: Vocabulary, layout: PackingConfig
) -> Batches:
    packer = _BinPacker(layout, TaskContext.get().partitionId() << COUNTER_BITS)
    for batch in split_text_batches(batches, PACK_BATCH_BYTES):
        token_ids, lengths = vocabulary.encode(batch["text"])
        for doc_id, offset, num_tokens in zip(
            batch["doc_id"].to_pylist(),
            lengths_to_offsets(lengths).tolist(),
            lengths.tolist(),
        ):
            for start, length in layout.cut(num_tokens):
                packer.add(
                    Piece(
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        token_ids[offset + start : offset + start + length].tobytes(),
                    )
                )
        yield from packer.drain()
    packer.finish()
    yield from packer.drain()


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    A piece holds ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``, as little-endian 32-bit
    ``ids``. It is placed at ``offset`` in ``sequence_id``, whose ``size_class`` is null if it was packed with next-fit.

    A null or empty text produces only the end token, and a long text spans as many sequences as it needs. Every row is
    packed, including duplicates and rows with a null id; up to ``MAX_OPEN_SEQUENCES`` copies of a piece are guaranteed
    separate sequences. Other columns are ignored, and empty input produces empty output.
    """
    # Sort so that packing is deterministic across task retries, regardless of input row order.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    schema = ", ".join(f"{name} long" for name in _INTEGER_FIELDS) + ", ids binary"
    return map_batches(
        sorted_docs, _pack_batches, schema, vocabulary=vocabulary, layout=layout
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``: its unpadded ``tokens`` count, ``doc_ids``, their ``offsets``, and ``ids``.

    The token ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_parts.alias("parts")
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(capacity - col("tokens"))
    padding = unhex(
        repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        "tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )
