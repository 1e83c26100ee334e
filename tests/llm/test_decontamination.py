"""Tests for detecting benchmark contamination in documents. Hand-built benchmark items are synthetic."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from spanloom.llm.corpus import TABLE_SCHEMAS
from spanloom.llm.decontamination import MatchConfig, find_leaks
from spanloom.llm.queries import benchmark_leaks
from spanloom.llm.simhash import HammingIndex, SlidingSimHash
from tests.builders import make_df
from tests.llm.builders import (
    LONG,
    EDGE_CASE_ROWS,
    REPEATED,
    collect_checking_passthrough,
    documents,
    replace_random_words,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows


def _make_benchmark_df(spark, items):
    return make_df(spark, TABLE_SCHEMAS["benchmark"], items)


@pytest.mark.parametrize("size", [1, 13, 255])
def test_sliding_simhash_matches_bitwise_majority_vote(size):
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    votes = [
        bits[start : start + size].sum(axis=0)
        for start in range(len(hashes) - size + 1)
    ]
    expected = [
        sum(2**bit for bit in range(64) if 2 * vote[bit] > size) for vote in votes
    ]
    assert SlidingSimHash(hashes).windows(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 9, 12])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(2 ** int(bit) for bit in rng.choice(64, n % 15, replace=False))
        for n in range(4000)
    ]
    queries = np.tile(entries, 20) ^ np.array(flip_masks, np.uint64)
    matches = {
        pair
        for batch in HammingIndex(entries, radius).search(queries)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius))
    )


def test_detects_copies_and_ignores_near_misses(spark):
    items = [make_prose(n_words, n_words) for n_words in (5, 14, 38, 60, 700)]
    expected_ids_by_passage = {
        **{item: [item_id] for item_id, item in enumerate(items)},
        items[2].upper().replace(" ", " ,\n“"): [2],
        replace_random_words(items[3], 1, "light"): [3],
        f"{items[1]} and {items[0]} and {items[1]}": [0, 1],
        " ".join(reversed(items[3].split())): [],
        items[3][: len(items[3]) // 2]: [],
        replace_random_words(items[3], 15, "heavy"): [],
    }
    texts = [
        f"{make_prose(n, 'before')} {passage} {make_prose(n, 'after')}"
        for n, passage in enumerate(expected_ids_by_passage)
    ]
    item_words = items[2].split()
    docs = documents(
        spark, [*texts, " ".join(item_words[:19]), " ".join(item_words[19:])]
    )
    rows = (
        find_leaks(docs, _make_benchmark_df(spark, enumerate(items)), block_words=500)
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        *expected_ids_by_passage.values(),
        [],
        [],
    ]
    assert [tuple(row.leaks[0]) for row in rows[:5]] == [(n, 1.0, n) for n in range(5)]


def _find_leaked_item_ids(
    spark, passages: list[str], items: list[str]
) -> list[list[int]]:
    texts = [
        f"{make_prose(30, ('before', n))} {passage} {make_prose(30, ('after', n))}"
        for n, passage in enumerate(passages)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), _make_benchmark_df(spark, enumerate(items))
    )
    return [
        row.item_id
        for row in leaks_df.orderBy("doc_id").select("leaks.item_id").collect()
    ]


def test_detects_excerpts_only_at_or_above_similarity_threshold(spark):
    items = [make_prose(n_words, n_words) for n_words in (*range(9, 160, 3), 322, 700)]
    expected_ids_by_passage = {}
    for item_id, words in enumerate(map(str.split, items)):
        min_words = -(-4 * (len(words) - 4) // 5) + 4
        for start in (0, 1, len(words) - min_words):
            expected_ids_by_passage[" ".join(words[start : start + min_words])] = [
                item_id
            ]
            expected_ids_by_passage[" ".join(words[start : start + min_words - 1])] = []
    assert _find_leaked_item_ids(spark, list(expected_ids_by_passage), items) == list(
        expected_ids_by_passage.values()
    )


def test_recall_is_high_for_copies_with_one_changed_word(spark):
    items = [make_prose(30 + n % 40, n) for n in range(400)]
    leaked_ids_per_doc = _find_leaked_item_ids(
        spark, [replace_random_words(item, 1, n) for n, item in enumerate(items)], items
    )
    assert (
        np.mean(
            [
                leaked_ids == [item_id]
                for item_id, leaked_ids in enumerate(leaked_ids_per_doc)
            ]
        )
        >= 0.97
    )


def test_text_shared_across_items_is_downweighted(spark):
    template = make_prose(40, "template")
    items = [f"{template} {make_prose(8, n)}" for n in range(9)]
    docs = documents(spark, [f"{template} {make_prose(8, 'unseen')}", items[4]])
    leaks_df = find_leaks(
        docs,
        _make_benchmark_df(spark, enumerate(items)),
        MatchConfig(similarity=0.3, radius=20),
    )
    max_similarities = [
        (row.doc_id, max(leak.similarity for leak in row.leaks))
        for row in leaks_df.collect()
    ]
    assert_rows(max_similarities, [(0, round(36 / 9 / (36 / 9 + 8), 9)), (1, 1.0)])


def test_handles_edge_case_rows_and_items(spark):
    items = [
        (1, REPEATED),
        (1, REPEATED),
        (None, LONG[-300:]),
        (2, None),
        (3, ""),
        (4, "one id"),
    ]
    rows = collect_checking_passthrough(
        find_leaks(
            make_edge_case_documents(spark, "leaks"), _make_benchmark_df(spark, items)
        ),
        "doc_id",
        "leaks",
    )
    expected = [
        (doc_id, {REPEATED: [1], LONG: [None]}.get(text, []))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        [(doc_id, [leak.item_id for leak in leaks]) for doc_id, leaks in rows], expected
    )


def test_handles_empty_inputs(spark):
    assert find_leaks(
        documents(spark, []), _make_benchmark_df(spark, [(1, REPEATED)])
    ).isEmpty()
    assert_rows(
        find_leaks(documents(spark, [REPEATED]), _make_benchmark_df(spark, [])),
        [(0, REPEATED, [])],
    )


def test_sample_corpus_leaks_match_substring_search(spark, data_dir):
    def load_normalized_texts(table_name: str) -> dict[int, str]:
        ids, texts = (
            pq.read_table(data_dir / "sf0.01" / f"{table_name}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
        return {
            row_id: " ".join(re.findall(r"\w+", text.casefold()))
            for row_id, text in zip(ids, texts)
        }

    items = load_normalized_texts("benchmark")
    expected = [
        (doc_id, [item_id for item_id in items if items[item_id] in text])
        for doc_id, text in load_normalized_texts("documents").items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        benchmark_leaks(spark, str(data_dir / "sf0.01")).select("doc_id", "item_ids"),
        expected,
    )
