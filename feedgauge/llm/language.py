"""Span-level language identification for mixed-language text.

Each word is scored per language from the character n-grams of its letters. The word's script narrows down the
candidate languages, and the Viterbi algorithm then finds the best labelling of the whole text, with a fixed penalty
per language switch. The model is a table of hashed n-gram counts over all training documents, so its size depends on
the number of languages rather than the size of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from feedgauge.cluster import Spill
from feedgauge.llm.arrays import (
    Words,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    split_text_batches,
)
from feedgauge.llm.spelling import hash_char_ngrams, sum_by_word
from feedgauge.llm.tasks import Batches, map_batches
from feedgauge.llm.text import select_id_and_text

UNDETERMINED = "und"

# Inclusive code point ranges of the Unicode blocks of widely used scripts. All other letters count as one script.
SCRIPTS = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02

ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS

# A language's feature vector holds its n-gram bucket counts followed by its word counts per script.
NUM_FEATURES = BUCKETS + len(SCRIPTS) + 1

# The model takes half a megabyte per language.
MAX_LANGUAGES = 256

# Interpolation weight of the pooled, all-language distribution in each language's n-gram distribution.
SMOOTHING = 0.01

# Scores and penalties are natural log-odds.
SWITCH_PENALTY = 12.0
EXCLUDED_SCORE = -1e4

# A scoring batch holds roughly this many bytes of text divided by the number of languages.
SCORE_BATCH_BYTES = 16 << 20

_SPAN_FIELDS = ("start", "end", "lang")


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to 1-based script id, with 0 for other letters and -1 for non-letters."""
    scripts = np.zeros(0x110000, np.int8)
    for script_id, blocks in enumerate(SCRIPTS.values(), start=1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return np.where(
        np.strings.isalpha(np.arange(len(scripts), dtype=np.uint32).view("U1")),
        scripts,
        np.int8(-1),
    )


class _Letters:
    """The lowercased letters of each vocabulary word, with letter ``counts`` and first-letter ``scripts``."""

    def __init__(self, vocabulary: pa.Array) -> None:
        code_points, lengths = to_code_points(pc.utf8_lower(vocabulary))
        scripts = _build_script_table()[code_points]
        is_letter = scripts >= 0
        offsets = lengths_to_offsets(is_letter)[lengths_to_offsets(lengths)]
        self._code_points = code_points.compress(is_letter)
        self.counts = np.diff(offsets)
        self.scripts = np.append(scripts.compress(is_letter), 0)[offsets[:-1]]

    def buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ngrams = hash_char_ngrams(self._code_points, self.counts, ORDERS)
        return (
            ((hashes >> (64 - BUCKET_BITS)).view(np.int64), word_ids)
            for hashes, word_ids in ngrams
        )


@dataclass(frozen=True)
class LanguageModel:
    """The ``log_odds`` of each n-gram bucket and the ``candidates`` for each script, with a column per language."""

    languages: list[str]
    log_odds: np.ndarray
    candidates: np.ndarray

    def word_scores(self, letters: _Letters) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its best one. Words without letters score 0."""
        num_words = len(letters.counts)
        scores = sum(
            sum_by_word(self.log_odds, *ngrams, num_words)
            for ngrams in letters.buckets()
        ) / len(ORDERS)
        scores[~self.candidates[letters.scripts]] = -np.inf
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), EXCLUDED_SCORE)
        scores[letters.counts == 0] = 0
        return scores


def _count_features(batches: Batches) -> Batches:
    counts_by_lang = defaultdict(lambda: np.zeros(NUM_FEATURES))
    for batch in split_text_batches(batches):
        for lang in batch["lang"].unique():
            words = Words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            letters = _Letters(words.vocabulary)
            feature_counts = counts_by_lang[lang.as_py()]
            word_counts = np.bincount(words.codes) * (letters.counts > 0)
            feature_counts[BUCKETS:] += np.bincount(
                letters.scripts, word_counts, NUM_FEATURES - BUCKETS
            )
            for buckets, word_ids in letters.buckets():
                feature_counts[:BUCKETS] += np.bincount(
                    buckets, word_counts[word_ids], BUCKETS
                )
    for lang, feature_counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "cell": feature_ids,
                "count": feature_counts[feature_ids],
            }
        )


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of ``text`` per ``lang``. Rows with a null in either are skipped.

    Raises ``ValueError`` for more than ``max_languages`` languages. With no languages, the model always predicts ``und``.
    """
    partial_counts = map_batches(
        docs.select("lang", "text").dropna(),
        _count_features,
        "lang string, cell long, count double",
    )
    totals = Spill(
        partial_counts.groupBy("lang", "cell").agg(F.sum("count").alias("count"))
    ).rows
    languages = sorted(
        lang for (lang,) in totals.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not languages:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((BUCKETS, 1), np.float32),
            np.ones((NUM_FEATURES - BUCKETS, 1), bool),
        )
    table = totals.select(
        "cell", array_position(lit(languages), col("lang")) - 1, "count"
    ).toArrow()
    counts = np.zeros((NUM_FEATURES, len(languages)))
    counts[table[0].to_numpy(), table[1].to_numpy()] = table[2].to_numpy()
    ngram_probs, script_probs = (
        part / part.sum(axis=0) for part in np.split(counts, [BUCKETS])
    )
    pooled_probs = ngram_probs.mean(axis=1, keepdims=True)
    ratios = np.divide(
        ngram_probs, pooled_probs, out=np.ones_like(ngram_probs), where=pooled_probs > 0
    )
    candidates = script_probs >= MIN_SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        languages,
        np.log(SMOOTHING + (1 - SMOOTHING) * ratios).astype(np.float32, "F"),
        candidates,
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's label on the best path through its text, for concatenated texts of the given ``lengths``.

    The forward pass is vectorized across texts, longest first, so it takes only as many steps as the longest has words.
    """
    offsets = lengths_to_offsets(lengths)
    length_order = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    time_major_order = offsets[length_order][
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + lengths_to_run_ids(active_counts)
    path_scores = scores[time_major_order]
    step_offsets = lengths_to_offsets(active_counts).tolist()
    for previous, (first, stop) in zip([None, *step_offsets], pairwise(step_offsets)):
        step_scores = path_scores[first:stop]
        if previous is not None:
            step_scores += np.maximum(
                path_scores[previous : previous + stop - first], -penalty
            )
        step_scores -= step_scores.max(axis=1, keepdims=True)
    relative_scores = np.empty_like(path_scores)
    relative_scores[time_major_order] = path_scores

    # Backtrack: keep the current label until it trails the best label by more than the switch penalty.
    labels = np.empty(len(scores), np.int64)
    switch_points = [
        np.append(-1, np.flatnonzero(column < -penalty)) for column in relative_scores.T
    ]
    for first, stop in pairwise(offsets.tolist()):
        while stop > first:
            label = relative_scores[stop - 1].argmax()
            start = max(
                first,
                switch_points[label][switch_points[label].searchsorted(stop) - 1] + 1,
            )
            labels[start:stop], stop = label, start
    return labels


def _identify_batches(
    batches: Batches, shared: Broadcast[LanguageModel], penalty: float
) -> Batches:
    model = shared.value
    lang_names = pa.array([*model.languages, UNDETERMINED])
    num_langs = len(model.languages)
    for batch in split_text_batches(batches, SCORE_BATCH_BYTES // max(4, num_langs)):
        words = Words(batch["text"])
        letters = _Letters(words.vocabulary)
        scores = model.word_scores(letters)[words.codes]
        labels = viterbi(scores, words.counts, penalty)
        word_to_text = lengths_to_run_ids(words.counts)

        # A span's confidence is the softmax of its summed scores, and its weight is its letter count.
        first_words = np.flatnonzero(
            np.diff(word_to_text * num_langs + labels, prepend=-1)
        )
        text_ids, lang_ids, last_words = (
            word_to_text[first_words],
            labels[first_words],
            np.append(first_words, len(labels))[1:] - 1,
        )
        weights = np.add.reduceat(letters.counts[words.codes], first_words)
        span_scores = np.add.reduceat(scores, first_words)
        odds = np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True), dtype=np.float64
        )
        text_scores = np.zeros((len(batch), num_langs))
        np.add.at(
            text_scores,
            (text_ids, lang_ids),
            weights * odds[np.arange(len(first_words)), lang_ids] / odds.sum(axis=1),
        )
        letter_counts = np.bincount(text_ids, weights, len(batch))
        predicted = lang_names.take(
            np.where(letter_counts > 0, text_scores.argmax(axis=1), num_langs)
        )
        is_known = pc.not_equal(predicted, UNDETERMINED).to_numpy(zero_copy_only=False)

        bounds = [
            words.characters_before(offsets, text_ids)
            for offsets in (words.starts[first_words], words.ends[last_words])
        ]
        spans = pa.StructArray.from_arrays(
            [*bounds, lang_names.take(lang_ids)], _SPAN_FIELDS
        ).filter(is_known[text_ids])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": predicted,
                "score": is_known
                * text_scores.max(axis=1)
                / np.maximum(letter_counts, 1),
                "spans": to_list_array(
                    spans, np.bincount(text_ids, minlength=len(batch)) * is_known
                ),
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each row's ``doc_id``, dominant language ``lang_pred``, confidence ``score`` and language ``spans``.

    A span covers ``start`` to ``end`` (exclusive) in 0-based code points. The score is the fraction of letters in spans
    of the dominant language, with each span weighted by its confidence. A text that is null or has no letters gets
    ``und``, score 0 and no spans. Each row is classified on its text alone, including duplicates and rows with a null
    id, and long texts are not truncated. Ties go to the first language in alphabetical order. Other columns are
    ignored, and empty input produces empty output.
    """
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        select_id_and_text(docs),
        _identify_batches,
        schema,
        shared=broadcast_model,
        penalty=switch_penalty,
    )
