"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, shiftrightunsigned, xxhash64

from spanloom.operators.sizing import MaterializedTable


def sample_distinct(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` distinct non-null values of a column with the smallest hashes, or all if there are fewer.

    The sample is independent of row order, partitioning and how often each value occurs. One scan is usually
    enough. If most rows are duplicates, the scan is repeated with a larger sampling fraction each time.
    """
    hashed_df = df.select(column).withColumn(
        "_hash", shiftrightunsigned(xxhash64(column), 2)
    )
    fraction = 2 * max_rows / max(df.count(), 1)
    while True:
        sample = MaterializedTable(
            hashed_df.where(
                isnotnull(column) & (col("_hash") < int(min(fraction, 1) * 2**62))
            ).distinct()
        )
        if sample.count > max_rows:
            max_hash = (
                sample.rows.select("_hash")
                .orderBy("_hash")
                .limit(max_rows)
                .agg(F.max("_hash"))
                .first()[0]
            )
            return sample.rows.where(col("_hash") <= max_hash).drop("_hash")
        if fraction >= 1:
            return sample.rows.drop("_hash")
        fraction *= 2 * max_rows / (sample.count + 8) + 1
