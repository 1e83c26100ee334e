"""Queries that take `(spark, folder)` and run the operators on full corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    broadcast,
    col,
    crc32,
    length,
    lit,
    log1p,
    nvl,
    octet_length,
    sha2,
    size,
)

from spanloom.llm.chat import drop_prefix_conversations, render_conversations
from spanloom.llm.corpus import read_corpus_table
from spanloom.llm.decontamination import find_leaks
from spanloom.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from spanloom.llm.line_chunks import remove_repeated_chunks
from spanloom.llm.mixing import mix_sources
from spanloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from spanloom.llm.quality import QualityModel, score_quality
from spanloom.llm.repeats import remove_repeats
from spanloom.llm.sampling import sample_distinct
from spanloom.llm.urls import ALLOW, BLOCK, Rule, UrlModel, has_host_term, classify_urls
from spanloom.operators.ranking import with_global_row_number
from spanloom.operators.sizing import materialize

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

MIN_QUALITY_SCORE = 0.3
TRAINING_DOCUMENTS = 20_000
SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the benchmark items it contains and the similarity of the closest match."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        array_max("leaks.similarity").alias("similarity"),
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conversations that are a prefix of another, and render the rest as training text with loss spans."""
    return render_conversations(
        drop_prefix_conversations(read_corpus_table(spark, folder, "conversations"))
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts for removed duplicate substrings of 200+ bytes, and a digest of the remaining text."""
    n_bytes = nvl(octet_length("text"), lit(0)).cast("bigint")
    return remove_repeats(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. The tree model is trained on all URLs, labelled by spam terms in their hostnames."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    model = UrlModel.fit(pages.withColumn("blocked", has_host_term(col("url"))))
    return classify_urls(pages, model, URL_RULES).drop("url")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, keeping their first occurrence in the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    return remove_repeated_chunks(docs).select("doc_id", "text", "n_lines_removed")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages whose markup identifies the article."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(
        pages, fit_extractor(materialize(label_by_markup(pages)))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on positively labelled documents against the full corpus. Holds out 20% of labels and ignores negatives."""
    positive_ids = sample_distinct(
        labels.where((col("quality") == 1) & ~_is_held_out()),
        "doc_id",
        TRAINING_DOCUMENTS,
    )
    return QualityModel.fit(
        docs.join(broadcast(positive_ids), "doc_id", "left_semi"),
        docs,
        TRAINING_DOCUMENTS,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score, whether it meets the threshold, and whether its label was held out."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, quality_model(docs, labels))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    grouped = group_near_duplicates(
        read_corpus_table(spark, folder, "documents"), SimilarityConfig(3, 0.85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def training_mix(docs: DataFrame) -> DataFrame:
    """Build a mix of 150% of the corpus word count, with at most two copies per document, slightly favouring long ones.

    `SOURCE_WEIGHTS` are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit(list(SOURCE_WEIGHTS))[
        ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return mix_sources(
        docs,
        sources.withColumn("weight", weight),
        1.5,
        2,
        importance=log1p(octet_length("text")),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    mixed = training_mix(read_corpus_table(spark, folder, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
