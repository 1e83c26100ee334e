"""Tests for content-defined chunking of lines and chunk-level deduplication."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, split, transform

from spanloom.llm import line_chunks
from spanloom.llm.line_chunks import (
    ChunkingConfig,
    split_into_chunks,
    remove_repeated_chunks,
)
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    REPEATED,
    collect_checking_passthrough,
    documents,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows, physical_plan


def _collect_chunks(docs, config=ChunkingConfig()) -> dict[int, list[tuple[int, int]]]:
    chunks_by_doc = defaultdict(list)
    for doc_id, start, stop, _ in sorted(split_into_chunks(docs, config).collect()):
        chunks_by_doc[doc_id].append((start, stop))
    return chunks_by_doc


def _find_repeated_line_runs(
    lines_per_doc: list[list[str]],
) -> list[tuple[int, int, list[str]]]:
    """Return (doc_id, start, lines) for each run with 2+ non-blank lines whose adjacent line pairs all repeat."""
    pair_counts, runs = (
        Counter(pair for lines in lines_per_doc for pair in pairwise(lines)),
        [],
    )
    for doc_id, lines in enumerate(lines_per_doc):
        boundaries = [
            0,
            *(n for n, pair in enumerate(pairwise(lines), 1) if pair_counts[pair] == 1),
            len(lines),
        ]
        runs += [
            (doc_id, start, lines[start:stop]) for start, stop in pairwise(boundaries)
        ]
    return [run for run in runs if sum(bool(line.strip()) for line in run[2]) > 1]


def test_chunks_cover_text_contiguously_within_size_limits(spark):
    texts = [make_prose(n, n, 1) for n in range(2, 40)] + [
        "\n".join(["same"] * n) for n in range(2, 20)
    ]
    for text, chunks in zip(
        texts,
        _collect_chunks(documents(spark, texts), ChunkingConfig(max_lines=6)).values(),
        strict=True,
    ):
        assert (chunks[0][0], chunks[-1][1]) == (0, text.count("\n") + 1)
        assert all(
            prev_chunk[1] == next_chunk[0]
            for prev_chunk, next_chunk in pairwise(chunks)
        )
        assert all(2 <= stop - start <= 7 for start, stop in chunks)


def test_removes_duplicate_passage_at_any_offset(spark):
    passage = make_prose(300, "passage", 3)
    texts = [
        f"{make_prose(n, n, 1)}\n{passage}\n{make_prose(5, -n, 1)}"
        for n in range(1, 12)
    ]
    result = remove_repeated_chunks(documents(spark, texts))
    first_row, *later_rows = result.orderBy("doc_id").collect()
    assert first_row.text == texts[0]
    assert all(85 <= row.n_lines_removed <= 100 for row in later_rows)
    removed_lines = {
        line
        for row in later_rows
        for line in set(texts[row.doc_id].split("\n")) - set(row.text.split("\n"))
    }
    assert removed_lines <= set(passage.split("\n"))
    assert "Python" not in physical_plan(result)


def test_removes_short_duplicate_passages_entirely_and_keeps_surrounding_lines(spark):
    texts, expected = [], []
    for n_lines in range(2, 12):
        passage = make_prose(6 * n_lines, n_lines, 6)
        for copy_index in range(4):
            prefix, suffix = (
                make_prose(copy_index + 1, (n_lines, copy_index, side), 1)
                for side in "ab"
            )
            texts.append(f"{prefix}\n{passage}\n{suffix}")
            expected.append(
                (f"{prefix}\n{suffix}", n_lines) if copy_index else (texts[-1], 0)
            )
    assert_rows(
        remove_repeated_chunks(documents(spark, texts)),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_keeps_single_repeated_line_between_blank_lines(spark):
    texts = [
        f"{make_prose(9, n)}\n\nIntroduction\n\n{make_prose(9, -n)}"
        for n in range(1, 20)
    ]
    assert_rows(
        remove_repeated_chunks(documents(spark, texts)),
        [(n, text, 0) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("more_lines", [0, 30])
def test_deduplication_matches_sequential_scan(spark, more_lines):
    rng = random.Random(4)
    line_pool = ["a", "b", "b ", "B", "", " ", *map(str, range(more_lines))]
    lines_per_doc = [rng.choices(line_pool, k=rng.randint(1, 25)) for _ in range(150)]
    runs = _find_repeated_line_runs(lines_per_doc)
    chunks = _collect_chunks(
        documents(spark, ["\n".join(run_lines) for *_, run_lines in runs])
    )
    seen, removed_indices = set(), defaultdict(set)
    for run_id, (doc_id, offset, run_lines) in enumerate(runs):
        for start, stop in chunks[run_id]:
            content = "\n".join(run_lines[start:stop])
            if content.strip() and content in seen:
                removed_indices[doc_id].update(range(offset + start, offset + stop))
            seen.add(content)
    expected = [
        (
            doc_id,
            "\n".join(
                line for n, line in enumerate(lines) if n not in removed_indices[doc_id]
            ),
            len(removed_indices[doc_id]),
        )
        for doc_id, lines in enumerate(lines_per_doc)
    ]
    assert any(removed_indices.values())
    assert_rows(
        remove_repeated_chunks(documents(spark, map("\n".join, lines_per_doc))),
        expected,
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_chunks,
        "_line_hashes",
        lambda: transform(split("text", "\n"), lambda _: lit(0)),
    )
    result = remove_repeated_chunks(documents(spark, ["a\nb", "a\nc", "a\nb"]))
    assert_rows(result, [(0, "a\nb", 0), (1, "a\nc", 0), (2, "", 2)])


def test_handles_edge_case_rows(spark):
    result = remove_repeated_chunks(make_edge_case_documents(spark, "n_lines_removed"))
    expected = [
        (doc_id, "", 8) if text == REPEATED and doc_id != 4 else (doc_id, text, 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        collect_checking_passthrough(result, "doc_id", "text", "n_lines_removed"),
        expected,
    )


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
