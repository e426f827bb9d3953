"""On-disk storage for a tokenized corpus, using wavelet matrix shards as both the data and its index.

Documents are concatenated in ascending ``doc_id`` order, and a position is a token offset from the start of the
corpus. Tasks write and read the shards; a Parquet manifest lists them with their start positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring

from feedgauge.cluster import Spill
from feedgauge.llm.arrays import (
    to_binary_array,
    chunk_by_size,
    lengths_to_offsets,
    split_text_batches,
)
from feedgauge.llm.tasks import Batches, map_batches, create_unique_file, open_file
from feedgauge.llm.text import select_id_and_text
from feedgauge.llm.tokens import Vocabulary
from feedgauge.llm.wavelet import Shard, write_shard
from feedgauge.operators.ranking import with_preceding_weight
from feedgauge.sources.folders import Folder

# Building or decoding a shard takes about 16 bytes of memory per token.
SHARD_TOKENS = 1 << 22

SHARDS_PER_TASK = 4

# Text prefix length for range partitioning rows with the same id. Preserves order and keeps Spark's range bounds small.
RANGE_CHARACTERS = 64

_Encoded = tuple[np.ndarray, pa.Array, np.ndarray]


def _group_into_shards(
    batches: Batches, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[list[_Encoded]]:
    """Encode documents into groups of at most ``shard_tokens`` tokens. A longer document gets its own group."""
    chunks, num_tokens = [], 0
    for batch in split_text_batches(batches):
        token_ids, lengths = vocabulary.encode(batch["text"])
        offsets = lengths_to_offsets(lengths)
        for start, stop in chunk_by_size(lengths, shard_tokens):
            chunk_tokens = token_ids[offsets[start] : offsets[stop]]
            if chunks and num_tokens + len(chunk_tokens) > shard_tokens:
                yield chunks
                chunks, num_tokens = [], 0
            chunks.append(
                (chunk_tokens, batch["doc_id"][start:stop], lengths[start:stop])
            )
            num_tokens += len(chunk_tokens)
    if chunks:
        yield chunks


def _write_shards(
    batches: Batches, folder: str, vocabulary: Vocabulary, shard_tokens: int
) -> Batches:
    for index, chunks in enumerate(
        _group_into_shards(batches, vocabulary, shard_tokens)
    ):
        token_ids, doc_ids, lengths = zip(*chunks)
        name, stream = create_unique_file(folder, ".wavelet")
        with stream:
            write_shard(
                stream,
                np.concatenate(token_ids),
                pa.concat_arrays(doc_ids),
                np.concatenate(lengths),
            )
        entry = {
            "task": TaskContext.get().partitionId(),
            "number": index,
            "name": name,
            "tokens": sum(map(len, token_ids)),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _open_shards(listings: Batches) -> Iterator[tuple[Shard, int]]:
    for listing in listings:
        for uri, start in zip(listing["uri"].to_pylist(), listing["start"].to_pylist()):
            with open_file(uri) as file:
                yield Shard(file), start


def _read_shards(listings: Batches) -> Batches:
    for shard, start in _open_shards(listings):
        doc_ids, lengths = shard.documents()
        offsets = lengths_to_offsets(lengths)
        token_ids = to_binary_array(shard.decode(), offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": token_ids,
            }
        )


def _count_tokens(listings: Batches, tokens: list[int]) -> Batches:
    for shard, _ in _open_shards(listings):
        counts = np.array([shard.count(token) for token in tokens], np.int64)
        yield pa.record_batch({"token": np.array(tokens, np.int64), "count": counts})


def _find_token(listings: Batches, token: int) -> Batches:
    for shard, start in _open_shards(listings):
        positions, (doc_ids, lengths) = shard.occurrences(token), shard.documents()
        offsets = lengths_to_offsets(lengths)
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        columns = {
            "position": start + positions,
            "doc_id": doc_ids.take(doc_indices),
            "offset": positions - offsets[doc_indices],
        }
        yield pa.record_batch(columns)


def _read_token_range(listings: Batches, first: int, stop: int) -> Batches:
    for shard, start in _open_shards(listings):
        positions = np.arange(max(first, start), min(stop, start + shard.size))
        yield pa.record_batch(
            {"position": positions, "token": shard.access(positions - start)}
        )


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus in a folder on storage shared by all executors."""

    spark: SparkSession
    location: str

    def write(
        self, docs: DataFrame, vocabulary: Vocabulary, shard_tokens: int = SHARD_TOKENS
    ) -> None:
        """Encode and store documents. The store must not already exist, and becomes visible only once fully written.

        A null or empty text is encoded as just the end id, and a document longer than a shard gets its own shard. Rows
        with the same id are all stored, ordered by text, and null ids sort last. Other columns are ignored,
        and empty input produces an empty store.
        """
        if Folder(self.spark, f"{self.location}/manifest").exists():
            raise FileExistsError(f"{self.location} already holds a token store")
        sort_key = col("doc_id").asc_nulls_last()
        partitioned = select_id_and_text(docs).repartitionByRange(
            sort_key, substring("text", 1, RANGE_CHARACTERS)
        )
        ordered = partitioned.sortWithinPartitions(sort_key, "text")
        schema = "task long, number long, name string, tokens long"
        written_shards = Spill(
            map_batches(
                ordered,
                _write_shards,
                schema,
                folder=self._shards,
                vocabulary=vocabulary,
                shard_tokens=shard_tokens,
            )
        )
        manifest = with_preceding_weight(
            written_shards.rows, [], col("task"), "number", col("tokens")
        )
        manifest.select(
            "name", col("preceding").alias("start"), "tokens"
        ).write.parquet(f"{self.location}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and little-endian 32-bit ``ids``."""
        return map_batches(
            self._listing(),
            _read_shards,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token``, using two rank queries per bit plane and no decoding."""
        shard_counts = map_batches(
            self._listing(),
            _count_tokens,
            "token long, count long",
            tokens=sorted(set(tokens)),
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and ``offset`` within that document."""
        return map_batches(
            self._listing(),
            _find_token,
            "position long, doc_id long, offset long",
            token=token,
        )

    def tokens_between(self, first: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[first, stop)``, opening only the overlapping shards."""
        return map_batches(
            self._listing(first, stop),
            _read_token_range,
            "position long, token long",
            first=first,
            stop=stop,
        )

    @property
    def _shards(self) -> str:
        return Folder(self.spark, f"{self.location}/shards").uri()

    def _listing(self, first: int = 0, stop: int | None = None) -> DataFrame:
        shards = self.spark.read.parquet(f"{self.location}/manifest").where(
            col("start") + col("tokens") > first
        )
        if stop is not None:
            shards = shards.where(col("start") < stop)
        uri = concat(lit(f"{self._shards}/"), "name").alias("uri")
        return shards.select(uri, "start").repartition(
            shards.count() // SHARDS_PER_TASK + 1
        )
