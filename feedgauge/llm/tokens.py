"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedgauge.llm.arrays import Words, lengths_to_offsets, concat_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# A worker clears its cache of words and token ids when it exceeds this size (about two million words).
REMEMBERED_BYTES = 80 << 20

# Punctuation that is looked up separately from the preceding word.
TRAILING_PUNCTUATION = b".,;:!?"

WORDS_PER_CALL = 256

# Per-word encoding is enabled only if it matches whole-text encoding on this text.
PROBE_TEXT = " It's 42,5%  of\tthe\r\nCafé's e\u0301tude... No?! A.b,c; d:'ll 'em <|endoftext|> x\u00a0y 日本語。 "


class Encoder:
    """Encodes batches of texts inside one Python worker.

    A vocabulary with an end-of-word suffix gives a word the same ids regardless of context. For such a vocabulary,
    each distinct word is tokenized once and texts are assembled from the cached ids.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()
        self._by_word = bool(suffix) and np.array_equal(
            self._from_words(pa.array([PROBE_TEXT]))[0], self._each([PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        return (
            self._from_words(texts) if self._by_word else self._each(texts.to_pylist())
        )

    def _forget(self) -> None:
        self._known, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _in_one_line(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string, using ``_each`` instead unless each yields one end-of-word token."""
        ids, _ = self._each([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(words)
            else self._each(words)
        )

    def _remember(self, words: pa.Array, alphabetic: bool) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        encode = self._in_one_line if alphabetic else self._each
        word_array = words.to_numpy(zero_copy_only=False)
        chunks = [
            encode(word_array[i : i + WORDS_PER_CALL].tolist())
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        if chunks:
            ids, lengths = map(np.concatenate, zip(*chunks))
            self._known = pa.concat_arrays([self._known, words])
            self._ids = np.concatenate((self._ids, ids))
            self._offsets = np.concatenate(
                (self._offsets, self._offsets[-1] + np.cumsum(lengths))
            )
        return np.arange(len(self._known) - len(words), len(self._known))

    def _places(self, vocabulary: pa.Array) -> np.ndarray:
        if (
            self._known.nbytes + self._ids.nbytes + self._offsets.nbytes
            > REMEMBERED_BYTES
        ):
            self._forget()
        matches = pc.index_in(self._known, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        for alphabetic in (True, False):
            cache_misses = np.flatnonzero(
                (cache_indices < 0) & (is_alpha == alphabetic)
            )
            cache_indices[cache_misses] = self._remember(
                vocabulary.take(cache_misses), alphabetic
            )
        return cache_indices

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, detached=TRAILING_PUNCTUATION)
        cache_indices = self._places(words.vocabulary)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[words.codes]
        return self._ids[concat_ranges(starts[words.codes], lengths)], np.diff(
            lengths_to_offsets(lengths)[words.offsets]
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast[str]
    end_id: int = END_ID

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> Vocabulary:
        """Read and broadcast a vocabulary file, by default from ``$TOKENIZER_DIR``. Executors need no local copy."""
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
        )
        return cls(
            spark.sparkContext.broadcast(file.read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated little-endian 32-bit token ids and per-document token counts, including ``end_id``."""
        ids, lengths = _get_worker_encoder(self.definition.value).encode(texts)
        return (
            np.insert(ids, np.cumsum(lengths), self.end_id).astype("<u4", copy=False),
            lengths + 1,
        )
