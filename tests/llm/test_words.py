"""Tests for the vectorised word splitter and piecewise tokenizer against reference versions."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import extract_words
from tillwatch.llm import tokenizing
from tillwatch.llm.words import NON_ALPHANUMERIC, WHITESPACE, Words

FRAGMENTS = [
    *"aZ7 \n\t\r\x0b\x1c\x00.!'_éÉ×ß\u0085\u00a0\u2003\u3000漢🙂",
    *("  ", "'s", "'ll", "abcdefgh", "abcdefghijklmnopqrstuv", "<|endoftext|>"),
]
BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def split_by_offsets(values, offsets) -> list[list]:
    return [values[start:end].tolist() for start, end in pairwise(offsets)]


@HYPOTHESIS_SETTINGS
@given(texts=BATCHES)
@pytest.mark.parametrize(
    ("separators", "pattern"),
    [
        (WHITESPACE, r"[^\x20\x09-\x0D]+"),
        (NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
def test_hashes_are_equal_iff_words_are_equal(separators, pattern, texts):
    actual = Words.split(pa.array(["cut off", *texts], pa.string())[1:], separators)
    expected = [extract_words(text, pattern) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@HYPOTHESIS_SETTINGS
@given(texts=BATCHES)
def test_piecewise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert split_by_offsets(*encoder.encode(pa.array(texts, pa.string()))) == list(
        map(ids_of, texts)
    )


def test_small_piece_cache_does_not_change_token_ids(
    encoder, ids_of, corpus, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMORY_BITS", 6)
    monkeypatch.setattr(tokenizing, "_MEMORY_IDS", 4_000)
    small_cache_encoder = tokenizing._Encoder(
        encoder.definition.value.text, encoder.vocabulary_size
    )
    for (text,) in corpus("documents", "text")[:60]:
        assert (
            small_cache_encoder.encode(pa.array([text]))[0].tolist()
            == ids_of(text)[:-1]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's  a DAY's work.", ""]
    tokenizer = Tokenizer.from_file(path)
    actual = tokenizing.DocumentEncoder.load(spark, path, end_id=7).encode(
        pa.array(texts)
    )
    assert split_by_offsets(*actual) == [
        [*tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts
    ]
