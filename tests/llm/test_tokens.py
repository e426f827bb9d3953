"""Test word splitting and per-word encoding against reference implementations."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm import tokens
from feedgauge.llm.arrays import Words, chunk_by_size, lengths_to_run_ids
from tests.llm.corpus import generate_text, split_words

FRAGMENTS = [
    *"aBJIzé İßΣ日7.,;:!?'’|<\t\n\r\x0b\x1c\x85  ́̌̇",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=20),
    max_size=6,
)
deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(
        os.environ[tokens.TOKENIZER_DIR_ENV_VAR], request.param
    ).read_text(encoding="utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert lengths.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


@deterministic_settings
@given(TEXTS)
def test_words_and_offsets_match_reference(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.vocabulary.take(words.codes).to_pylist() == expected
    text_indices = lengths_to_run_ids(words.counts)
    starts, ends = (
        words.characters_before(offsets, text_indices)
        for offsets in (words.starts, words.ends)
    )
    assert [
        texts[text_index][start:end]
        for text_index, start, end in zip(text_indices, starts, ends)
    ] == expected


@deterministic_settings
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(encoders, texts)


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    for seed in range(5):
        assert_same_ids(encoders, [generate_text(seed, 600), generate_text(0, 30)])


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 2, 9, 0, 4, 1, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
