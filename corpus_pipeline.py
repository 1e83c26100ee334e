"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory, which also contains
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from spanloom.llm.corpus import WORD_PATTERN, PassthroughFrame, read_corpus_table
from spanloom.llm.decontamination import find_leaks
from spanloom.llm.line_chunks import remove_repeated_chunks
from spanloom.llm.mixing import explode_copies
from spanloom.llm.near_duplicates import drop_near_duplicates
from spanloom.llm.quality import score_quality
from spanloom.llm.queries import MIN_QUALITY_SCORE, quality_model, training_mix
from spanloom.operators.sizing import materialize
from spanloom.session import build_session
from spanloom.sources.files import write_new


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document is labelled good, all are kept."""
    model = quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    passthrough = PassthroughFrame(docs, ["text"])
    return passthrough.restore(
        score_quality(passthrough.rows, model).where(col("score") >= MIN_QUALITY_SCORE)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first, and update `n_chars`. Drop documents this leaves without words."""
    passthrough = PassthroughFrame(docs, ["doc_id", "text", "n_chars"])
    is_unchanged = col("n_lines_removed") == 0
    deduped_df = remove_repeated_chunks(passthrough.rows).where(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    return passthrough.restore(
        deduped_df, n_chars=when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    passthrough = PassthroughFrame(docs, ["doc_id", "text"])
    with_leaks_df = find_leaks(
        passthrough.rows, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return passthrough.restore(with_leaks_df.where(size("leaks") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each copy of a document in the training mix."""
    return explode_copies(training_mix(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn a corpus into a training mix.")
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="a new Parquet folder for the mix")
    options = parser.parse_args()
    write_new(run(build_session(), options.corpus), options.target)
