"""Tests that the fingerprint collision rate estimates generalised Jaccard similarity."""

import math
import random

import numpy as np
from pyspark.sql.functions import col

from spanloom.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.builders import make_df
from tests.llm.brute_force import generalised_jaccard
from tests.llm.builders import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_rows, physical_plan

# Per-word counts for each pair of texts. Most pairs share a vocabulary and differ only in term frequency.
COUNTS = [
    [(1, 2)],
    [(1, 100)],
    [(30, 40), (7, 2)],
    [(1, 1)] * 10 + [(1, 0), (0, 1)] * 5,
    [(500, 100)] + [(1, 1)] * 400,
    [(2, 3), (3, 2)] * 50,
]


def test_collision_rate_is_unbiased_and_draws_are_independent(spark):
    n_trials = 150
    text_pairs = [
        [
            "".join(
                f"w{case_id}.{trial}.{word_id} " * count_pair[side]
                for word_id, count_pair in enumerate(counts)
            )
            for side in (0, 1)
        ]
        for case_id, counts in enumerate(COUNTS)
        for trial in range(n_trials)
    ]
    result = fingerprint_texts(
        documents(spark, [text for pair in text_pairs for text in pair])
    )
    fingerprints = [row.fingerprint for row in sorted(result.collect())]
    pairs_df = make_df(
        spark, "a string, b string", zip(fingerprints[::2], fingerprints[1::2])
    )
    estimates = np.array(
        pairs_df.select(fingerprint_similarity(col("a"), col("b"))).collect()
    ).reshape(len(COUNTS), n_trials)
    for case_estimates, pair in zip(estimates, text_pairs[::n_trials]):
        true_similarity = generalised_jaccard(*pair)
        expected_std = math.sqrt(true_similarity * (1 - true_similarity) / 64)
        assert abs(
            case_estimates.mean() - true_similarity
        ) < 4 * expected_std / math.sqrt(n_trials)
        assert 0.75 * expected_std < case_estimates.std() < 1.25 * expected_std
    assert "Python" not in physical_plan(result)


def test_fingerprint_ignores_word_order_case_and_whitespace(spark):
    words = [f"wörd{n % 70}" for n in range(200)]
    texts = [
        " ".join(words),
        "\n\t".join(random.Random(0).sample(words, 200)).upper() + " ",
    ]
    assert (
        fingerprint_texts(documents(spark, texts), draws=8)
        .select("fingerprint")
        .distinct()
        .count()
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = fingerprint_texts(
        make_edge_case_documents(spark, "fingerprint", "term"),
        ["doc_id", "weight"],
        draws=8,
    ).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, "weight") for doc_id, _ in {row[:2] for row in EDGE_CASE_ROWS}],
    )
    assert {len(row.fingerprint) for row in rows} == {32}
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[5]
    )
    assert len({row.fingerprint for row in rows}) == 6


def test_handles_empty_input(spark):
    assert fingerprint_texts(documents(spark, []), draws=8).isEmpty()
