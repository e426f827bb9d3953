"""Test GRU gradients against finite differences and the toxicity classifier on held-out documents."""

import string
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from feedgauge.llm import queries, toxicity
from feedgauge.llm.gru import GRUNetwork, ForwardPass
from feedgauge.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    ngram_hashes,
    labels,
    generate_text,
    split_words,
)
from tests.support import read_rows, records

# Synthetic toxic terms: nonsense words with a common prefix.
INSULTS = ("grumphax", "grumphel", "grumphony", "grumphish")


def text(seed, num_words, insults=()):
    words = generate_text(seed, num_words).split()
    for i, insult in enumerate(insults):
        words.insert((seed + 5 * i) % num_words, insult)
    return " ".join(words)


ROWS = [
    (n, text(n, 20 + n % 150, INSULTS[n % 3 :][:2] if n % 5 == 0 else ()))
    for n in range(400)
]
LABELS = [(n, 1, int(n % 5 == 0)) for n in range(400)] + [
    (0, 1, 0),
    (1, 1, None),
    (None, 1, 1),
    (9001, 1, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        documents(spark, [*ROWS, *EDGE_CASE_ROWS]), labels(spark, LABELS)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GRUNetwork(
        *(rng.normal(0, 0.7, param.shape) for param in GRUNetwork.random(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 4, 3))
    weights = rng.normal(size=4)
    valid_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    param_grads, input_grads = ForwardPass(
        network, inputs, valid_mask, learning=True
    ).gradients(weights)
    for values, gradient in zip([*network, inputs], [*param_grads, input_grads]):
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(network, inputs, valid_mask).logits @ weights)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def reference_score(model, text):
    """Score a text without batching: one window, direction and word at a time."""
    network, config = model.network, model.design
    embeddings = dict(zip(model.features.tolist(), model.embeddings))
    zero_vector = np.zeros(config.width)

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def embed_word(word):
        normalized = word.lower().strip(string.punctuation)
        ngram_embedding = sum(
            (
                embeddings.get(ngram_hash, zero_vector)
                for ngram_hash in ngram_hashes(normalized, (3, 4, 5, 6))
            ),
            zero_vector,
        )
        return np.concatenate(
            (
                embeddings.get(
                    xxhash.xxh3_64_intdigest(normalized.encode()), zero_vector
                ),
                ngram_embedding,
            )
        )

    def iter_hidden_states(inputs, direction):
        state = np.zeros(config.hidden)
        for vector in inputs:
            input_proj = np.split(
                network.from_input[direction] @ vector
                + network.gate_bias[direction, :, 0],
                3,
            )
            state_proj = np.split(network.from_state[direction] @ state, 3)
            update = sigmoid(input_proj[0] + state_proj[0])
            reset = sigmoid(input_proj[1] + state_proj[1])
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            yield state

    def score_window(inputs):
        padded = inputs + [np.zeros(2 * config.width)] * (config.window - len(inputs))
        hidden_states = np.hstack(
            (
                list(iter_hidden_states(padded, 0)),
                list(iter_hidden_states(padded[::-1], 1))[::-1],
            )
        )[: len(inputs)]
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ network.attention)
        )
        return sigmoid(pooled @ network.output + network.output_bias[0])

    inputs = [embed_word(word) for word in split_words(text)]
    last_start = max(0, len(inputs) - config.window)
    return max(
        score_window(inputs[start : start + config.window])
        for start in {*range(0, last_start, config.stride), last_start}
    )


def test_score_matches_reference_max_window_score(model):
    texts = [
        text(seed, num_words, INSULTS[: seed % 3])
        for seed, num_words in enumerate((1, 5, 95, 96, 97, 168, 169, 400), 99)
    ]
    texts += [f"{text(1, 250)} GRUMPHAX!", "?! É"]
    assert model.score(pa.array(texts)) == pytest.approx(
        [reference_score(model, doc_text) for doc_text in texts], rel=1e-3
    )


def test_detects_insults_at_any_position_and_unseen_spelling_variants(model):
    words = generate_text(5000, 20_000).split()
    toxic_texts = [
        " ".join([*words[:i], "Grumphax,", "grumphel", *words[i:]])
        for i in (0, 71, 95, 9999, 20_000)
    ]
    assert (
        model.score(
            pa.array([*toxic_texts, text(5001, 40, ["grumphuu", "grumphiest"])])
        ).min()
        >= 0.7
    )
    assert (
        model.score(
            pa.array([" ".join(words), *(text(seed, 80) for seed in range(6000, 6200))])
        ).max()
        < 0.7
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [text(1, 5), text(2, 300, INSULTS[:1]), "", text(3, 97)]
    assert model.score(pa.array(texts)) == pytest.approx(
        [model.score(pa.array([doc_text]))[0] for doc_text in texts], abs=1e-5
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, text(7000, 50, INSULTS))], partitions=12
    )
    rows = records(score_toxicity(docs_df, model))
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [row["doc_id"] for row in rows if row["predicted"]] == [1]
    assert {row["doc_id"] for row in rows if row["score"] == 0} == {9001, 9002, 9003}
    assert row_multiset(drop_toxic(docs_df, model), *docs_df.columns) == row_multiset(
        docs_df.where("NOT doc_id <=> 1"), *docs_df.columns
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("marks", "share"), [([], 1 / 2), ([(1, 1, 0), (2, 1, 0)], 1 / 4)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    fallback_model = fit_toxicity(documents(spark, ROWS[:5]), labels(spark, marks))
    assert fallback_model.score(pa.array(["any text", ""])) == pytest.approx([share, 0])


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    samples = []
    for rows, partitions in ((ROWS, 1), (ROWS[::-1], 5)):
        with patch.object(toxicity, "train") as mock_train:
            fit_toxicity(
                documents(spark, rows, partitions),
                labels(spark, LABELS),
                SampleLimits(30, 12_000),
            )
        samples.append(
            list(
                zip(
                    mock_train.call_args.args[0].to_pylist(),
                    mock_train.call_args.args[1],
                )
            )
        )
    assert samples[0] == samples[1]
    for label in (0, 1):
        text_lengths = [
            len(doc_text) for doc_text, toxic in samples[0] if toxic == label
        ]
        assert 10 < len(text_lengths) <= 30 and sum(text_lengths) <= 12_000


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    rows = records(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    positive_rates = [
        np.mean(
            [
                row["predicted"]
                for row in held_out
                if labels_by_id.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
