import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flowsieve.llm.batches import (
    NON_ASCII_SEPARATOR_MASK,
    Words,
    split_batches,
    ngram_hashes,
    sliding_argmin,
)
from tests.llm.corpus import plain_words, spaced_words, windows

TEXTS = st.lists(
    st.none() | st.text("aB é,\n\t\x00😀", max_size=60) | st.text(), min_size=1
)


def decode_words(words):
    bounds = zip(words.first, words.first[1:])
    return [
        [word.decode() for word in words.between(start, end)] for start, end in bounds
    ]


@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(texts, pa.string())
    assert decode_words(Words.of(column)) == list(map(spaced_words, texts))
    assert decode_words(Words.of(column, NON_ASCII_SEPARATOR_MASK, lower=True)) == list(
        map(plain_words, texts)
    )


def test_words_that_differ_in_any_byte_have_different_hashes():
    words = [
        "a" * n + char + "a" * m
        for n in range(40)
        for m in (0, 7, 30)
        for char in "b\x00"
    ]
    hashes = Words.of(pa.array([" ".join(words), "\n".join(reversed(words))])).hashes()
    assert len(set(hashes)) == len(set(words))
    assert hashes.tolist() == hashes.tolist()[::-1]


@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(1, 12))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(words, width):
    hashes = ngram_hashes(
        Words.of(pa.array([" ".join(words)])).hashes(), width
    ).tolist()
    pairs = set(zip(windows(words, width), hashes, strict=True))
    assert len(pairs) == len(set(hashes)) == len(set(windows(words, width)))


@given(st.lists(st.integers(0, 5), max_size=60), st.integers(1, 24))
def test_sliding_argmin_returns_first_index_on_ties(values, width):
    actual = sliding_argmin(np.array(values, dtype=np.uint64) << 60, width)
    assert actual.tolist() == [
        n + w.index(min(w)) for n, w in enumerate(windows(values, width))
    ]


def test_split_batches_preserves_rows_and_order():
    texts = ["x" * 900, None, "y" * 5000, "", "z" * 900]
    batches = list(split_batches([pa.record_batch({"text": texts})], 1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert len(batches) > 2
