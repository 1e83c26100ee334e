"""Tests for quality scoring with positive-unlabelled (PU) learning. Hand-built junk texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from spanloom.llm.corpus import read_corpus_table
from spanloom.llm.positive_unlabelled import estimate_prior, fit_non_negative
from spanloom.llm.quality import QualityModel, score_quality
from spanloom.llm.queries import quality_model, quality_scores
from spanloom.llm.sampling import sample_distinct
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    REPEATED,
    collect_checking_passthrough,
    documents,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def make_features(is_positive: np.ndarray) -> np.ndarray:
        return np.insert(
            rng.normal(size=(len(is_positive), 4)) / 4 - ~is_positive[:, None] * 0.7,
            0,
            1,
            axis=1,
        )

    positives = make_features(np.ones(1000, bool))
    unlabelled = make_features(rng.random(4000) < prior)
    estimated_prior = estimate_prior(positives, unlabelled)
    assert abs(estimated_prior - prior) < 0.03
    true_labels = rng.random(2000) < prior
    assert (
        (
            make_features(true_labels)
            @ fit_non_negative(positives, unlabelled, estimated_prior)
            > 0
        )
        == true_labels
    ).mean() > 0.98


def test_sample_distinct_ignores_order_partitioning_and_duplicates(spark):
    values_df = spark.range(1000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sample_df = sample_distinct(values_df, "value", 50)
    assert sample_df.count() == 50
    assert_rows(
        sample_distinct(
            values_df.union(values_df.where("value < 500")).repartition(5), "value", 50
        ),
        sample_df,
    )


def test_classifies_held_out_sample_documents(spark, data_dir):
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    rows = quality_scores(spark, str(data_dir / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_training_ignores_held_out_and_negative_labels(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, str(data_dir / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    corrupted_labels = labels.withColumn(
        "quality",
        expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, nullif(quality, 0))"),
    )
    assert quality_model(docs.repartition(3), corrupted_labels) == quality_model(
        docs, labels
    )


def test_separates_texts_that_differ_only_in_vocabulary(spark):
    rng = random.Random(0)

    def make_texts(alphabet: str, n: int) -> list[str]:
        return [
            " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(60))
            for _ in range(n)
        ]

    unlabelled_df = documents(spark, make_texts("abc", 300) + make_texts("xyz", 200))
    model = QualityModel.fit(documents(spark, make_texts("abc", 200)), unlabelled_df)
    scored_df = score_quality(
        documents(spark, make_texts("abc", 50) + make_texts("xyz", 50)), model
    )
    assert scored_df.where("(score > 0.5) != (doc_id < 50)").isEmpty()


def test_handles_edge_case_rows(spark):
    clean_texts = [make_prose(20 + n, n, 10) for n in range(200)]
    junk_texts = [f"BUY {n} NOW!!! $$$ " * 20 for n in range(60)]
    model = QualityModel.fit(
        documents(spark, [*clean_texts[::2], None]),
        documents(spark, [*clean_texts, *junk_texts, None]),
    )
    scores = collect_checking_passthrough(
        score_quality(make_edge_case_documents(spark, "score"), model), "text", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and len(set(scores)) == len(
        {row[1] for row in EDGE_CASE_ROWS}
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""] and dict(scores)[REPEATED] > 0.9


def test_handles_empty_inputs(spark):
    model = QualityModel.fit(documents(spark, []), documents(spark, [REPEATED]))
    assert_rows(
        score_quality(documents(spark, [REPEATED]), model).select("score"), [(0.5,)]
    )
    assert score_quality(documents(spark, []), model).isEmpty()
