"""Tests for each pipeline stage using seeded cases. The junk documents and the benchmark item are synthetic."""

import pytest

import corpus_pipeline
from spanloom.llm.corpus import TABLE_SCHEMAS
from spanloom.operators.sizing import materialize
from tests.builders import make_df
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    REPEATED,
    replace_random_words,
    make_prose,
    with_clashing_columns,
)

ITEM = make_prose(30, "item")
FOOTER = make_prose(200, "footer", 10)

CLEAN_DOCS = {100 + n: make_prose(n * n // 40 + 1, n, 10) for n in range(150)}
JUNK_DOCS = {300 + n: f"BUY {n} NOW!!! $$$ " * 20 for n in range(40)}
SEEDED_DOCS = {
    400: CLEAN_DOCS[200],
    401: f"{make_prose(50, 401, 10)}\n{FOOTER}",
    402: f"{make_prose(70, 402, 10)}\n{FOOTER}",
    403: replace_random_words(CLEAN_DOCS[240].replace("\n", " "), 2, 403),
    404: f"{make_prose(40, 404, 10)} {ITEM} {make_prose(40, -404, 10)}",
}


def _write_corpus(spark, corpus_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, TABLE_SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rows = [
        (doc_id, text, "en", f"source{doc_id % 4}", len(text))
        for doc_id, text in (CLEAN_DOCS | JUNK_DOCS | SEEDED_DOCS).items()
    ]
    labels = [
        *((doc_id, 1, 0) for doc_id in CLEAN_DOCS),
        (None, 1, 0),
        (1, 1, None),
        (300, None, None),
        (100, 1, 0),
    ]
    corpus_dir = _write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), labels=labels, benchmark=[(1, ITEM)]
    )
    docs = make_df(spark, TABLE_SCHEMAS["documents"], rows + EDGE_CASE_ROWS)
    docs = with_clashing_columns(docs, "score", "leaks", "n_lines_removed")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def _get_dropped_doc_ids(outputs, stage: str) -> set[int]:
    previous_stage = list(outputs)[list(outputs).index(stage) - 1]
    return {row.doc_id for row in outputs[previous_stage]} - {
        row.doc_id for row in outputs[stage]
    }


def test_quality_stage_drops_junk_and_keeps_clean_documents(outputs):
    assert {
        doc_id for doc_id in _get_dropped_doc_ids(outputs, "quality") if doc_id >= 100
    } == JUNK_DOCS.keys()


def test_line_dedup_drops_exact_duplicates_and_trims_shared_footer(outputs):
    assert _get_dropped_doc_ids(outputs, "line_dedup") - {None} == {400, 5}
    assert {row.doc_id for row in outputs["line_dedup"] if row.text == REPEATED} == {4}
    rows_by_id = {row.doc_id: row for row in outputs["line_dedup"]}
    assert rows_by_id[401].text == SEEDED_DOCS[401] and all(
        rows_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS.items()
    )
    assert (
        rows_by_id[402].n_chars
        == len(rows_by_id[402].text)
        < len(SEEDED_DOCS[402]) - len(FOOTER) / 2
    )


def test_near_dedup_removes_near_duplicates_and_duplicate_rows(outputs):
    assert _get_dropped_doc_ids(outputs, "near_dedup") == {403}
    assert [row.doc_id for row in outputs["near_dedup"]].count(4) == 1


def test_decontamination_drops_contaminated_document(outputs):
    assert _get_dropped_doc_ids(outputs, "decontamination") == {404}


def test_mixing_emits_one_row_per_copy(outputs):
    copies = {(row.doc_id, row.text): row.copies for row in outputs["mixing"]}
    assert len(outputs["mixing"]) == sum(copies.values()) and set(copies.values()) == {
        1,
        2,
    }


def test_stages_before_mixing_preserve_input_columns(outputs):
    input_row = outputs["input"][0]
    for rows in list(outputs.values())[1:-1]:
        assert list(rows[0].asDict()) == list(input_row.asDict()) and {
            row[5:] for row in rows
        } == {input_row[5:]}


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_corpus(spark, tmp_path)).isEmpty()
