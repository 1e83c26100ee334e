"""Tests for SetSketch, connected components and near-duplicate grouping, checked against brute force."""

import random

import numpy as np
import pytest

from spanloom.llm.arrays import Tokens, counts_to_offsets
from spanloom.llm.components import connected_components
from spanloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from spanloom.llm.set_sketch import (
    NUM_REGISTERS,
    JointEstimate,
    band_width,
    merge,
    compute_sketches,
)
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.builders import (
    collect_checking_passthrough,
    documents,
    replace_random_words,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows


def _compute_sketches(*sets: np.ndarray) -> np.ndarray:
    return compute_sketches(
        Tokens(np.concatenate(sets), counts_to_offsets(np.array(list(map(len, sets)))))
    )


def _random_elements(n: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=n, dtype=np.uint64)


@pytest.mark.parametrize("n", [2, 40, 200_000])
def test_sketches_are_mergeable_and_independent_of_batching(n):
    elements = _random_elements(n)
    left, empty, right = _compute_sketches(
        elements[: n // 2], elements[:0], elements[n // 3 :]
    )
    assert (
        merge(left, right) == _compute_sketches(elements)[0]
    ).all() and not empty.any()


@pytest.mark.parametrize(
    ("shared", "own", "other"),
    [(17, 3, 0), (850, 75, 75), (500, 100, 400), (0, 300, 300)],
)
def test_joint_estimate_is_accurate_with_no_false_negatives(shared, own, other):
    similarity = shared / (shared + own + other)
    estimates = []
    candidate_flags = set()
    for seed in range(100):
        elements = _random_elements(own + shared + other, seed)
        left, right = _compute_sketches(elements[: own + shared], elements[own:])
        estimate = JointEstimate(
            left, own + shared, right[None], np.array([shared + other])
        )
        estimates.append(estimate.most_likely()[0])
        candidate_flags.add(estimate.may_reach(0.85, 1e-5)[0])
    assert abs(np.mean(estimates) - similarity) < 0.015 and np.std(estimates) < 0.035
    assert candidate_flags == {similarity >= 0.85}


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_lsh_band_width_bounds_false_negative_rate(similarity):
    width = band_width(similarity, 1e-5)
    assert (1 - similarity**width) ** (NUM_REGISTERS // width) <= 1e-5


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (7, 7),
        (2000, 2000),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_rows(
        connected_components(make_df(spark, "node bigint, root bigint", edges)),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [2**21, 2**16])
def test_groups_match_brute_force_even_when_exceeding_block_size(spark, block_bytes):
    base_text = make_prose(100, "base")
    edit_chain = [make_prose(120, "drift")]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    borderline_words = make_prose(22, "limit").split()
    texts = (
        [replace_random_words(base_text, n % 5, n) for n in range(150)]
        + edit_chain
        + [make_prose(50, n) for n in range(20)]
    )
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[3:]),
        " ".join(borderline_words[:-4]),
    ]
    texts += ["Two words", "two\tWORDS ", "É", "é", "words two"]
    random.Random(0).shuffle(texts)
    result = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(3, 0.85), block_bytes
    ).drop("text")
    assert_rows(
        result, brute_force.near_duplicate_groups(dict(enumerate(texts)), 3, "0.85")
    )


def test_handles_edge_case_rows(spark):
    result = group_near_duplicates(make_edge_case_documents(spark, "component_id"))
    expected = [(n, 0, n, True) for n in (1, 2, 3)] + [
        (4, 76, 4, True),
        (7, 1, 7, True),
    ] * 2
    expected += [
        (5, 76, 4, False),
        (None, 76, None, True),
        (None, 1, None, True),
        (6, 119_996, 6, True),
    ]
    assert_rows(
        collect_checking_passthrough(
            result, "doc_id", "n_shingles", "component_id", "kept"
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduplicated_rows = collect_checking_passthrough(
        drop_near_duplicates(make_edge_case_documents(spark)), "doc_id"
    )
    assert_rows(
        deduplicated_rows, [(doc_id,) for doc_id in (1, 2, 3, 4, None, None, 6, 7, 7)]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
