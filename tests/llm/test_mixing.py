"""Tests for resampling sources to their target word counts."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from spanloom.llm.mixing import mix_sources, explode_copies
from spanloom.llm.queries import source_mix
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_edge_case_documents,
)
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def _make_weights_df(spark, weights: dict):
    return make_df(spark, "source string, weight double", weights.items())


def test_mix_is_deterministic_and_meets_redistributed_targets_within_half_a_document(
    spark,
):
    rng = random.Random(5)
    doc_counts = {"huge": 3000, "mid": 500, "small": 40, None: 300, "unlisted": 9}
    weights = {"huge": 1, "mid": 2, "small": 5, None: 0.2}
    sources = list(Counter(doc_counts).elements())
    rows = [(n, "w " * rng.randint(0, 20), source) for n, source in enumerate(sources)]
    docs = make_df(spark, DOCS_SCHEMA, rows)
    mixed_rows = mix_sources(docs, _make_weights_df(spark, weights), 1.5).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        source_sizes[row.source] += len(row.text.split())
        sampled_sizes[row.source] += row.size * row.copies
    targets = brute_force.target_word_counts(
        source_sizes, weights | {"unlisted": 0}, 1.5, 2
    )
    expected = [
        (source, source_sizes[source], targets[source]) for source in source_sizes
    ]
    assert_rows(
        {(row.source, row.source_size, row.target) for row in mixed_rows}, expected
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 10 for source, target in targets.items()
    )
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in mixed_rows)
    assert_rows(
        mix_sources(
            make_df(spark, DOCS_SCHEMA, rows[::-1]).repartition(5),
            _make_weights_df(spark, weights),
            1.5,
        ),
        mixed_rows,
    )


def test_sampling_probability_is_proportional_to_importance(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source", "id % 4 AS merit"
    )
    mixed_df = mix_sources(
        docs, _make_weights_df(spark, {"web": 1}), 0.3, importance=col("merit")
    )
    copies_by_importance = dict(mixed_df.groupBy("merit").sum("copies").collect())
    assert sum(copies_by_importance.values()) == 6000 and copies_by_importance[0] == 0
    assert all(
        abs(copies_by_importance[importance] - 1000 * importance) < 100
        for importance in copies_by_importance
    )


def test_handles_edge_case_rows(spark):
    mixed_df = mix_sources(
        make_edge_case_documents(spark, "size", "copies"),
        _make_weights_df(spark, {"a": 1, "b": 1, None: 1}),
        3.0,
    )
    expected = [
        (doc_id, len(brute_force.words(text)), 2) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        collect_checking_passthrough(mixed_df, "doc_id", "size", "copies"), expected
    )


def test_explode_copies_emits_one_row_per_copy(spark):
    mixed_df = make_df(spark, "doc_id bigint, copies int", [(1, 0), (2, 1), (3, 2)])
    assert_rows(explode_copies(mixed_df).drop("copies"), [(2, 1), (3, 1), (3, 2)])


def test_handles_empty_input_and_null_text(spark):
    assert mix_sources(
        make_df(spark, DOCS_SCHEMA, []), _make_weights_df(spark, {})
    ).isEmpty()
    null_text_df = mix_sources(
        make_df(spark, DOCS_SCHEMA, [(1, None, "a")]), _make_weights_df(spark, {"a": 1})
    )
    assert_rows(null_text_df, [(1, None, "a", 0, 0, 0.0, 0)])


def test_sample_corpus_mix_meets_targets(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    source_sizes, sampled_sizes = Counter(), Counter()
    rows_by_id = {
        row.doc_id: row for row in source_mix(spark, str(data_dir / "sf0.01")).collect()
    }
    for doc in docs:
        source_sizes[doc["source"]] += len(brute_force.words(doc["text"]))
        sampled_sizes[doc["source"]] += rows_by_id[doc["doc_id"]].taken
    targets = brute_force.target_word_counts(
        source_sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(source_sizes))},
        1.5,
        2,
    )
    expected = [(doc["doc_id"], targets[doc["source"]]) for doc in docs]
    assert_rows([(doc_id, row.target) for doc_id, row in rows_by_id.items()], expected)
    assert all(
        abs(sampled_sizes[source] / target - 1) < 0.05
        for source, target in targets.items()
    )
