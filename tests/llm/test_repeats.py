"""Tests for suffix arrays and exact substring deduplication, checked against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm.arrays import flatten_to_bytes
from spanloom.llm.queries import repeated_strings
from spanloom.llm.repeats import remove_repeats
from spanloom.llm.suffix_arrays import (
    SortedRun,
    compute_lcp_array,
    split_into_segments,
    find_duplicate_locations,
    suffix_array,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    documents,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows

BYTE_FRAGMENTS = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"\0" * 9])
BYTE_STRINGS = st.lists(BYTE_FRAGMENTS, min_size=1, max_size=30).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(BYTE_STRINGS, st.integers(2, 40))
def test_suffix_and_lcp_arrays_match_brute_force(content, depth):
    data = np.frombuffer(content, np.uint8)
    suffix_order = suffix_array(data, depth)
    prefixes = [content[start : start + depth] for start in suffix_order]
    assert sorted(suffix_order) == list(range(len(content)))
    assert [prefix.ljust(depth, b"\0") for prefix in prefixes] == sorted(
        prefix.ljust(depth, b"\0") for prefix in prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_order, depth).tolist() == expected


def test_suffix_array_sorts_input_too_long_for_packed_keys():
    data = np.random.default_rng(0).integers(97, 113, 2**21 + 5, dtype=np.uint8)
    prefixes = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 11)), 12)[
        suffix_array(data, 12)
    ]
    assert (prefixes.view("S12")[:-1] <= prefixes.view("S12")[1:]).all()


@settings(deadline=None, max_examples=300)
@given(st.lists(BYTE_STRINGS, max_size=4), st.integers(2, 40))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    contents, length
):
    data, offsets = flatten_to_bytes(pa.array(contents, pa.binary()))
    window_counts = Counter()
    anchor_by_window = {}
    anchor_counts = Counter()
    for start, stop, anchor, count in zip(*split_into_segments(data, offsets, length)):
        anchor_counts[anchor] += count
        for window in (
            data[pos : pos + length].tobytes()
            for pos in range(start, stop - length + 1)
        ):
            window_counts[window] += 1
            assert anchor_by_window.setdefault(window, anchor) == anchor
    assert window_counts == Counter(
        text[pos : pos + length]
        for text in contents
        for pos in range(len(text) - length + 1)
    )
    assert all(
        anchor_counts[anchor_by_window[window]] > 1
        for window, count in window_counts.items()
        if count > 1
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sets(
            st.sampled_from([b"a\0", b"aa", b"\0a", b"\xffa", b"ab", b"\0\0"]),
            min_size=1,
        ),
        max_size=9,
    )
)
def test_merging_sorted_runs_finds_all_duplicate_keys(keys_per_run):
    keys_per_run = list(map(sorted, keys_per_run))
    runs = [
        SortedRun(np.array(keys, "S2"), pa.array([f"{n} {key}" for key in keys]))
        for n, keys in enumerate(keys_per_run)
    ]
    key_counts = Counter(key for keys in keys_per_run for key in keys)
    expected = {
        f"{n} {key}"
        for n, keys in enumerate(keys_per_run)
        for key in keys
        if key_counts[key] > 1
    }
    assert {
        location
        for locations in find_duplicate_locations(runs)
        for location in locations.to_pylist()
    } == expected


@pytest.mark.parametrize(("length", "shard_bytes"), [(6, 2**19), (20, 40), (200, 300)])
def test_removes_repeats_within_and_across_shards(spark, length, shard_bytes):
    rng = random.Random(length)
    shared_passages = [make_prose(n, n) for n in (1, 3, 12, 25, 40, 70)] + [
        "é" * length,
        "\0" * length,
        "abc" * length,
    ]

    def make_fragment() -> str:
        return (
            rng.choice(shared_passages)[rng.randrange(4) :]
            if rng.random() < 0.6
            else make_prose(5, rng.random())
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 6))) for _ in range(120)
    ]
    texts += ["x" * length, "y" * (length + 1), "z" * (length - 1), "z" * (length - 1)]
    result = remove_repeats(documents(spark, texts), length, shard_bytes).drop("text")
    expected = [
        (n, *reference)
        for n, reference in enumerate(brute_force.repeated_spans(texts, length))
    ]
    assert_rows(result, expected)


def test_handles_edge_case_rows(spark):
    rows = collect_checking_passthrough(
        remove_repeats(make_edge_case_documents(spark, "removed")),
        "doc_id",
        "removed",
        "kept_bytes",
    )
    reference_results = brute_force.repeated_spans(
        [row[1] for row in EDGE_CASE_ROWS], 200
    )
    assert_rows(
        rows,
        [
            (row[0], *reference)
            for row, reference in zip(EDGE_CASE_ROWS, reference_results)
        ],
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_sample_corpus_repeats_match_brute_force(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            docs["doc_id"], docs["text"], brute_force.repeated_spans(docs["text"], 200)
        )
    ]
    assert_rows(repeated_strings(spark, str(data_dir / "sf0.001")), expected)
