"""Corpus table schemas and the conventions shared by all document operators.

An operator returns its input rows and columns with the result columns appended. An input column with the same name
as a result column is overwritten; no other name is reserved. A *document* is a distinct (`doc_id`, `text`) pair,
either of which may be null. Rows with the same pair count as one document and get the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, xxhash64

from spanloom.sources.files import total_bytes
from spanloom.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY_COLUMNS = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"

_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning documents and pages if too small for one split per core."""
    path = table_path(data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    is_compute_heavy = name in ("documents", "pages")
    return (
        df.repartition(num_cores)
        if is_compute_heavy and total_bytes(spark, path) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("bigint")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = DOC_KEY_COLUMNS,
    how: str = "left",
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_aliases = {key: f"_twin_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class PassthroughFrame:
    """Wrapper that passes the caller's columns through an operator without name collisions.

    In `rows`, only `used_columns` keep their names. The others get temporary aliases so that they cannot collide
    with the operator's intermediate columns.
    """

    def __init__(self, table: DataFrame, used_columns: Sequence[str]):
        self._names = {
            name if name in used_columns else f"_other_{i}": name
            for i, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def restore(self, processed_df: DataFrame, **results: Column) -> DataFrame:
        """Select the original columns and `results` from `processed_df`, which must be derived from `rows`."""
        original_columns = [
            (name, results.get(name, col(alias)))
            for alias, name in self._names.items()
            if name in results or name.lower() not in results
        ]
        new_columns = [
            (name, expr)
            for name, expr in results.items()
            if name not in self._names.values()
        ]
        names, exprs = zip(*original_columns, *new_columns)
        # Rename after the select: an alias in the same projection could shadow a name used by a result expression.
        return processed_df.select(*exprs).toDF(*names)


class DocumentFrame(PassthroughFrame):
    """Passthrough wrapper for documents. `rows` exposes `text`, `DOC_KEY_COLUMNS` and `extra_columns`."""

    def __init__(self, table: DataFrame, extra_columns: Sequence[str] = ()):
        super().__init__(table, ["doc_id", "text", *extra_columns])
        self.rows = self.rows.withColumn("text_hash", xxhash64("text"))

    def texts(self) -> DataFrame:
        """Select the key and text columns, in order, so that joins with the result and with `rows` reuse a shuffle."""
        columns = [
            name for name in self.rows.columns if name in (*DOC_KEY_COLUMNS, "text")
        ]
        return self.rows.select(*columns).withColumn(
            "doc_id", col("doc_id").cast("bigint")
        )
