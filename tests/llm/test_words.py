"""Test word tokenization, hashing, counting and lookup against pure-Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cinelake.llm.arrays import SortedHashIndex
from cinelake.llm.words import WordSpans, count_word_frequencies

# Synthetic texts covering every UTF-8 byte length, all ASCII whitespace, and the adjacent control characters.
TEXTS = st.lists(
    st.none()
    | st.text("abé語😀\x00\x08\x0e\x1f\xa0 \t\n\v\f\r")
    | st.text("ab ", min_size=9)
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def hash_words(texts):
    return WordSpans.of(pa.array(texts, pa.string())).hashes().tolist()


@settings(deadline=None, database=None)
@given(TEXTS)
@example([])
def test_spans_match_words_and_hashes_are_position_independent(texts):
    spans = WordSpans.of(pa.array(["before", *texts, "after"])[1:-1])
    expected = [word for text in texts for word in split_words(text)]
    assert spans.take(np.arange(len(spans.starts))).to_pylist() == expected
    assert np.diff(spans.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert spans.hashes().tolist() == hash_words(expected[::-1])[::-1]


def test_hash_depends_on_byte_values_order_and_length():
    words = {
        "a" * n_before + char + "a" * n_after
        for n_before in range(40)
        for n_after in range(40)
        for char in "ab\x00"
    }
    words |= {
        first * 8 + second * 8 + third * 8
        for first in "xyz"
        for second in "xyz"
        for third in "xyz"
    }
    assert len(set(hash_words(sorted(words)))) == len(words)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=3))
@example([["seven77 eight888 eight888\x00 eight8888", None], ["eight888 eight8888"]])
def test_word_counts_are_aggregated_across_chunks(chunks):
    batches = count_word_frequencies(pa.array(texts, pa.string()) for texts in chunks)
    actual = [
        pair
        for words, counts in batches
        for pair in zip(words.to_pylist(), counts.tolist(), strict=True)
    ]
    expected = Counter(
        word for texts in chunks for text in texts for word in split_words(text)
    )
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 257, 5000])
@pytest.mark.parametrize(
    ("low", "high"), [(0, 2**64), (0, 10**6), (2**64 - 10**6, 2**64)]
)
def test_index_lookup_handles_uniform_and_skewed_hashes(size, low, high):
    hashes = np.random.default_rng(size).integers(low, high, 2 * size + 10, np.uint64)
    sorted_hashes = np.unique(hashes[:size])
    keys = np.append(hashes, np.array([0, 2**64 - 1], np.uint64))
    positions = {value: index for index, value in enumerate(sorted_hashes.tolist())}
    assert SortedHashIndex(sorted_hashes).find(keys).tolist() == [
        positions.get(key, -1) for key in keys.tolist()
    ]
