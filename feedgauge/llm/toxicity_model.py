"""Toxicity classifier: a GRU over the word and character n-gram embeddings of sliding text windows.

A document's score is the maximum of its window scores. Labels are document-level, so training alternates between
selecting each document's top-scoring window and training on those windows. To guide the first selection, one
embedding dimension is initialized to the log-odds evidence that the word or n-gram is more common in toxic documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm.arrays import (
    Words,
    to_code_points,
    hash_strings,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from feedgauge.llm.gru import Adam, GRUNetwork, ForwardPass, sigmoid
from feedgauge.llm.spelling import hash_char_ngrams, sum_by_word

NGRAM_ORDERS = (3, 4, 5, 6)

# Each embedding is summed into either the word half or the character half of a word's input vector.
WORD_INPUT, CHARACTER_INPUT = 0, 1

# A feature counts as evidence if its lower confidence bound at this z-score raises the odds of toxicity by this factor.
EVIDENCE_SIGMAS, EVIDENCE_ODDS = 3.0, 2.0

WINDOWS_PER_PASS = 512
WORDS_PER_BLOCK = 16_384


@dataclass(frozen=True)
class ModelConfig:
    """Model architecture and training hyperparameters.

    Windows of ``window`` words start every ``stride`` words. Embeddings have ``width`` dimensions and cover up to
    ``telling_features`` words and n-grams selected by evidence, plus up to ``common_words`` selected by frequency.
    """

    window: int = 96
    stride: int = 72
    width: int = 4
    hidden: int = 8
    telling_features: int = 20_000
    common_words: int = 200
    searches: int = 4
    steps_per_search: int = 60
    batch: int = 64
    network_rate: float = 0.03
    embedding_rate: float = 0.003
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("windows must advance, and leave no gaps")


class _Windows:
    """Sliding windows over a batch of texts. The last window aligns with the text's end; texts with no words have none."""

    def __init__(self, lengths: np.ndarray, config: ModelConfig) -> None:
        self._steps = np.arange(config.window)[:, None]
        last_starts = np.maximum(lengths - config.window, 0)
        self.counts = (-(-last_starts // config.stride) + 1) * (lengths > 0)
        self._text_of = lengths_to_run_ids(self.counts)
        offsets = lengths_to_offsets(lengths)
        self.starts = np.minimum(
            concat_ranges(np.zeros_like(lengths), self.counts) * config.stride,
            last_starts[self._text_of],
        )
        self._firsts, self._stops = (
            offsets[self._text_of] + self.starts,
            offsets[self._text_of + 1],
        )

    def positions(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position at each time step of the given windows, and a mask that is false for padding."""
        positions = self._firsts[window_ids] + self._steps
        return (
            np.minimum(positions, self._stops[window_ids] - 1),
            positions < self._stops[window_ids],
        )

    def passes(self) -> list[np.ndarray]:
        return np.split(
            np.arange(len(self.starts)),
            range(WINDOWS_PER_PASS, len(self.starts), WINDOWS_PER_PASS),
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window, skipping texts with no windows."""
        return np.lexsort((-scores, self._text_of))[
            lengths_to_offsets(self.counts)[:-1][self.counts > 0]
        ]


def _extract_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word and character n-gram hashes, with their input slots, for each block of the vocabulary.

    A slot is ``2 * word_id + input_half``, where the half is ``WORD_INPUT`` or ``CHARACTER_INPUT``.
    """
    for start in range(0, max(1, len(vocabulary)), WORDS_PER_BLOCK):
        normalized = pc.utf8_trim(
            pc.utf8_lower(vocabulary[start : start + WORDS_PER_BLOCK]),
            string.punctuation,
        )
        hashes = [hash_strings(normalized)]
        slots = [2 * np.arange(len(normalized)) + WORD_INPUT]
        for ngram_hashes, word_ids in hash_char_ngrams(
            *to_code_points(normalized), NGRAM_ORDERS
        ):
            hashes.append(ngram_hashes)
            slots.append(2 * word_ids + CHARACTER_INPUT)
        yield np.concatenate(hashes), np.concatenate(slots) + 2 * start


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier made up of hashed ``features``, their ``embeddings``, and a GRU ``network``."""

    design: ModelConfig
    features: np.ndarray
    embeddings: np.ndarray
    network: GRUNetwork

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text, or 0 for a text with no words."""
        encoded = _EncodedTexts(self, Words(texts))
        logits = encoded.window_logits()
        scores = np.zeros(len(texts))
        scores[encoded.windows.counts > 0] = sigmoid(
            logits[encoded.windows.worst(logits)].astype(float)
        )
        return scores


class _EncodedTexts:
    """A batch of texts encoded as model input: their ``windows`` and the in-vocabulary features of each word."""

    def __init__(self, model: ToxicityModel, words: Words) -> None:
        self._model = model
        self._codes = words.codes
        self._distinct = len(words.vocabulary)
        self.windows = _Windows(words.counts, model.design)
        rows, slots = [], []
        for hashes, block_slots in _extract_features(words.vocabulary):
            feature_ids = pc.index_in(hashes, pa.array(model.features))
            rows.append(feature_ids.drop_null().to_numpy())
            slots.append(
                block_slots.compress(
                    feature_ids.is_valid().to_numpy(zero_copy_only=False)
                )
            )
        order = np.argsort(np.concatenate(slots), kind="stable")
        self._rows = np.concatenate(rows)[order]
        self._slots = np.concatenate(slots)[order]
        self._known = np.bincount(self._slots // 2, minlength=self._distinct)
        self._first_known = lengths_to_offsets(self._known)

    def window_logits(self) -> np.ndarray:
        word_vectors = self._embed(self._rows, self._slots, self._distinct)
        logits = []
        for positions, mask in map(self.windows.positions, self.windows.passes()):
            inputs = word_vectors.take(self._codes[positions], axis=0) * mask[..., None]
            logits.append(ForwardPass(self._model.network, inputs, mask).logits)
        return np.concatenate(logits)

    def window_evidence(self) -> np.ndarray:
        evidence = np.bincount(
            self._slots // 2, self._model.embeddings[self._rows, 0], self._distinct
        )
        batches = map(self.windows.positions, self.windows.passes())
        return np.concatenate(
            [(evidence[self._codes[pos]] * mask).sum(axis=0) for pos, mask in batches]
        )

    def gradients(
        self, window_ids: np.ndarray, labels: np.ndarray, logit_offset: float
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss over the given windows, adding ``logit_offset`` to their logits."""
        positions, mask = self.windows.positions(window_ids)
        word_ids, inverse = np.unique(self._codes[positions], return_inverse=True)
        pair_ids = concat_ranges(self._first_known[word_ids], self._known[word_ids])
        rows = self._rows[pair_ids]
        slots = (
            2 * lengths_to_run_ids(self._known[word_ids]) + self._slots[pair_ids] % 2
        )
        inputs = self._embed(rows, slots, len(word_ids))[inverse] * mask[..., None]
        forward = ForwardPass(self._model.network, inputs, mask, learning=True)
        network_grads, input_grads = forward.gradients(
            ((sigmoid(forward.logits + logit_offset) - labels) / len(labels)).astype(
                np.float32
            )
        )
        word_grads = sum_by_word(
            input_grads[mask], slice(None), inverse[mask], len(word_ids)
        )
        slot_grads = word_grads.reshape(2 * len(word_ids), -1)
        return [
            sum_by_word(slot_grads, slots, rows, len(self._model.features)),
            *network_grads,
        ]

    def _embed(self, rows: np.ndarray, slots: np.ndarray, words: int) -> np.ndarray:
        return sum_by_word(self._model.embeddings, rows, slots, 2 * words).reshape(
            words, 2 * self._model.design.width
        )


def _log_odds_margin(
    toxic: np.ndarray, total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-odds margin of each feature's Wilson lower bound over the evidence threshold, clipped at 0."""
    z_squared = EVIDENCE_SIGMAS**2
    lower_bound = (
        toxic
        + z_squared / 2
        - np.sqrt(z_squared * (toxic * (1 - toxic / total) + z_squared / 4))
    ) / (total + z_squared)
    return np.log(
        np.maximum(
            lower_bound
            / (1 - lower_bound)
            * (1 - base_rate)
            / base_rate
            / EVIDENCE_ODDS,
            1,
        )
    )


def _document_frequencies(words: Words, text_mask: np.ndarray) -> np.ndarray:
    """Return the document frequency of each vocabulary word among the texts selected by ``text_mask``."""
    counts = np.zeros(len(words.vocabulary))
    for codes in compress(np.split(words.codes, words.offsets[1:-1]), text_mask):
        counts[codes] += 1
    return counts


def _select_features(
    words: Words, labels: np.ndarray, config: ModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed and return their hashes and evidence scores. Each word counts once per text.

    Only features that occur in toxic texts can be evidence, so they are collected first and no others are counted.
    """
    toxic_freq = _document_frequencies(words, labels == 1)
    total_freq = _document_frequencies(words, labels >= 0)
    candidates = np.zeros(0, np.uint64)
    for hashes, _ in _extract_features(words.vocabulary.filter(toxic_freq > 0)):
        merged = np.sort(np.concatenate((candidates, hashes)))
        candidates = merged[np.diff(merged, prepend=np.uint64(0)) != 0]
    toxic_counts, total_counts, whole_word_counts = np.zeros((3, len(candidates)))
    for hashes, slots in _extract_features(words.vocabulary):
        order = np.argsort(hashes)
        indices, stops = (
            np.searchsorted(candidates, hashes[order], side)
            for side in ("left", "right")
        )
        indices, (word_ids, input_half) = indices[indices < stops], np.divmod(
            slots[order][indices < stops], 2
        )
        np.add.at(toxic_counts, indices, toxic_freq[word_ids])
        np.add.at(total_counts, indices, total_freq[word_ids])
        np.add.at(
            whole_word_counts,
            indices,
            total_freq[word_ids] * (input_half == WORD_INPUT),
        )
    evidence = _log_odds_margin(
        toxic_counts, total_counts, (toxic_freq.sum() + 1) / (total_freq.sum() + 2)
    )
    predictive = np.argsort(-evidence, kind="stable")[
        : min(config.telling_features, np.count_nonzero(evidence))
    ]
    selected = np.union1d(
        predictive, np.argsort(-whole_word_counts, kind="stable")[: config.common_words]
    )
    return candidates[selected], evidence[selected]


def train(
    texts: pa.Array,
    labels: np.ndarray,
    base_rate: float,
    config: ModelConfig = ModelConfig(),
) -> ToxicityModel:
    """Train a model on texts with binary ``labels``, where ``base_rate`` is the toxic fraction of the corpus.

    If either class is missing among the texts that have words, the model predicts ``base_rate`` for all such texts.
    """
    rng = np.random.default_rng(config.seed)
    words = Words(texts)
    features, evidence = _select_features(words, labels, config)
    embeddings = np.zeros((len(features), config.width), np.float32)
    embeddings[:, 0] = evidence
    model = ToxicityModel(
        config,
        features,
        embeddings,
        GRUNetwork.random(2 * config.width, config.hidden, rng),
    )
    model.network.output_bias[:] = prior_logit = np.log(base_rate / (1 - base_rate))
    class_indices = [
        np.flatnonzero(labels[words.counts > 0] == label) for label in (0, 1)
    ]
    if not all(map(len, class_indices)):
        model.network.output[:] = 0
        return model

    encoded = _EncodedTexts(model, words)
    samples_per_class = config.batch // 2
    optimizer = Adam(
        [embeddings, *model.network],
        [config.embedding_rate] + [config.network_rate] * len(model.network),
    )
    for iteration in range(config.searches):
        top_windows = encoded.windows.worst(
            encoded.window_logits() if iteration else encoded.window_evidence()
        )
        for _ in range(config.steps_per_search):
            batch = np.concatenate(
                [rng.choice(indices, samples_per_class) for indices in class_indices]
            )
            # Batches are class-balanced, so subtract the prior log-odds from the logits during training.
            gradients = encoded.gradients(
                top_windows[batch], np.repeat([0, 1], samples_per_class), -prior_logit
            )
            optimizer.step(gradients, scale=1 - iteration / config.searches)
    return model
