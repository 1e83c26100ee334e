"""Tests for hashing words and shingles into arrays."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm.arrays import slice_by_cost, hash_shingles, hash_words
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("ab \n\0é", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokens = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [brute_force.words(text) for text in texts]
    assert np.diff(tokens.bounds).tolist() == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, tokens.hashes)))
        == len(set(all_words))
        == len(set(tokens.hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_intersection_sizes_match_brute_force(texts, width):
    actual = (
        hash_shingles(hash_words(pa.array(texts, pa.string())), width)
        .distinct()
        .as_lists()
        .to_pylist()
    )
    expected = [brute_force.shingle_set(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.lists(st.integers(0, 30)))
def test_slice_by_cost_covers_all_items_within_limit(costs):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in slice_by_cost(np.array(costs, np.int64), 10)
    ]
    assert [cost for chunk in chunks for cost in chunk] == costs
    assert all(sum(chunk[1:]) <= 10 for chunk in chunks)
