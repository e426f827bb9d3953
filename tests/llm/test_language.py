"""Tests for language identification: spans in synthetic languages, Viterbi decoding and held-out accuracy."""

import math
import random
import unicodedata
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from feedgauge.llm import queries
from feedgauge.llm.language import identify_languages, fit_language_model, viterbi
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    ngram_hashes,
    generate_text,
)
from tests.support import read_rows, records

SYLLABLES = {
    "en": ("th", "ing", "er", "ou"),
    "de": ("sch", "ung", "er", "ü"),
    "ru": ("но", "ст", "ая"),
    "zh": "日本語中文",
}


def generate_language_text(lang, num_words, seed=999):
    return generate_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return fit_language_model(
        documents(
            spark, [*rows, (1, None, "en"), (2, "zzz", None), (3, "123", "digits")]
        )
    )


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_finds_optimal_paths(penalty):
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(1).normal(0, 2, (lengths.sum(), 3))
    labels = viterbi(scores, lengths, penalty)
    for emissions, decoded_path in zip(
        *(np.split(array, np.cumsum(lengths)[:-1]) for array in (scores, labels))
    ):
        path_scores = {
            path: sum(row[label] for row, label in zip(emissions, path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(emissions))
        }
        assert path_scores[tuple(decoded_path)] == pytest.approx(
            max(path_scores.values())
        )


def ngram_buckets(word):
    return [ngram_hash >> 47 for ngram_hash in ngram_hashes(word, (1, 2, 3, 4))]


def detect_script(word):
    return unicodedata.name(word[0]).split()[0]


def reference_word_scores(word, ngram_counts):
    candidates = [
        lang
        for lang in SYLLABLES
        if detect_script(SYLLABLES[lang][0]) == detect_script(word)
    ]
    scores = Counter(dict.fromkeys(candidates, 0.0))
    for bucket, lang in product(ngram_buckets(word), candidates):
        freqs = {
            other: counts[bucket] / counts.total()
            for other, counts in ngram_counts.items()
        }
        mean_freq = sum(freqs.values()) / len(freqs)
        scores[lang] += (
            math.log(0.01 + 0.99 * freqs[lang] / mean_freq) / 4 if mean_freq else 0
        )
    return {
        lang: scores[lang] - max(scores.values()) if lang in scores else -1e4
        for lang in SYLLABLES
    }


def reference_prediction(words, ngram_counts, penalty):
    """Return the span languages, the dominant language and its score using brute-force search over label paths."""
    scores = [reference_word_scores(word, ngram_counts) for word in words]

    def score_path(path):
        return sum(
            emission[lang] for emission, lang in zip(scores, path)
        ) - penalty * sum(a != b for a, b in pairwise(path))

    best_path = max(product(SYLLABLES, repeat=len(words)), key=score_path)
    support = Counter()
    spans = [
        (lang, list(indices))
        for lang, indices in groupby(range(len(words)), best_path.__getitem__)
    ]
    for lang, indices in spans:
        odds = {
            other: math.exp(sum(scores[i][other] for i in indices))
            for other in SYLLABLES
        }
        support[lang] += (
            sum(len(words[i]) for i in indices) * odds[lang] / sum(odds.values())
        )
    ((dominant_lang, weighted_chars),) = support.most_common(1)
    return (
        [lang for lang, _ in spans],
        dominant_lang,
        pytest.approx(weighted_chars / sum(map(len, words)), rel=1e-4),
    )


def test_spans_and_scores_match_brute_force(spark, model):
    training_words = {
        lang: " ".join(
            generate_language_text(lang, 60, seed) for seed in range(20)
        ).split()
        for lang in SYLLABLES
    }
    ngram_counts = {
        lang: Counter(bucket for word in words for bucket in ngram_buckets(word))
        for lang, words in training_words.items()
    }
    rng, texts = random.Random(5), []
    for _ in range(40):
        main, other = rng.sample(sorted(SYLLABLES), 2)
        texts.append(
            [
                *rng.sample(training_words[main], 3),
                rng.choice(["erer", "thung", "ouer"]),
                training_words[other][0][:3],
            ]
        )
    docs = documents(
        spark, [(n, ", ".join(words).upper()) for n, words in enumerate(texts)]
    )
    for row in records(identify_languages(docs, model, switch_penalty=3.0)):
        actual = [span["lang"] for span in row["spans"]], row["lang_pred"], row["score"]
        assert actual == reference_prediction(texts[row["doc_id"]], ngram_counts, 3.0)


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "sv"), (2, "same words", "da")])
    assert row_multiset(
        identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == {("da", 0.5): 2}


def test_segments_multilingual_text_into_spans(spark, model):
    lengths = [("de", 12), ("ru", 1), ("en", 20_000), ("de", 9), ("zh", 2)]
    parts = [
        (lang, generate_language_text(lang, num_words)) for lang, num_words in lengths
    ]
    text = "\n".join(part for _, part in parts)
    (row,) = records(identify_languages(documents(spark, [(1, text, "ru")]), model))
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == parts
    assert row["lang_pred"] == "en" and 0.99 < row["score"] < 1


def test_switch_penalty_controls_single_word_spans(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_language_text('en', 9)} schung {generate_language_text('en', 9)}",
            )
        ],
    )
    span_counts = [
        len(records(identify_languages(docs, model, penalty))[0]["spans"])
        for penalty in (1.0, 20.0)
    ]
    assert span_counts == [3, 1]


def test_edge_cases_and_empty_input(spark, model):
    assert model.languages == sorted(SYLLABLES)
    rows = records(
        identify_languages(
            documents(spark, [*EDGE_CASE_ROWS, (1, "αβγ")], partitions=12), model
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        has_letters = row["doc_id"] not in (9001, 9002, 9003, 2**62)
        assert (
            (row["lang_pred"] != "und")
            == bool(row["spans"])
            == (0 < row["score"] <= 1)
            == has_letters
        )
    assert identify_languages(documents(spark, []), model).count() == 0
    untrained_predictions = identify_languages(
        documents(spark, EDGE_CASE_ROWS), fit_language_model(documents(spark, []))
    )
    assert row_multiset(untrained_predictions, "lang_pred", "score") == {
        ("und", 0.0): len(EDGE_CASE_ROWS)
    }


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, [(n, "text", str(n)) for n in range(3)]), max_languages=2
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    langs = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    rows = records(queries.language_spans(spark, sample))
    is_correct = [
        row["lang_pred"] == langs[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(langs) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.97
