"""Row numbering and top-k selection without shuffling a large table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from spanloom.operators.sizing import MaterializedTable, materialize
from spanloom.session import get_max_task_rows

SortOrder = Sequence[Column | str]


def ranking_order(
    value_col: str, keys: Sequence[str], descending: bool = True
) -> list[Column]:
    """Return the sort order for all ranked tables: by `value_col`, then by `keys` ascending, always nulls last."""
    primary_order = (
        desc_nulls_last(value_col) if descending else asc_nulls_last(value_col)
    )
    return [primary_order, *map(asc_nulls_last, keys)]


def _with_row_number(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_k_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows, ranked in `place`. Each task emits only its local top `k`."""
    return _with_row_number(df.orderBy(*order).limit(k), order)


def top_k_rows_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows per group, ranked in `place`. For `k` up to 1,000, Spark limits before the shuffle."""
    return _with_row_number(df, order, by).where(col("place") <= k)


def with_global_row_number(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add `place`, a 1-based bigint row number, over all rows or within a few fixed groups given by `by`.

    Input too large for one task is range-partitioned and sorted, and each partition's local row numbers are
    offset by the sizes of the preceding partitions. End `order` with a unique column so that ties do not cause skew.
    """
    materialized = MaterializedTable(df)
    df = materialized.rows
    if materialized.count <= get_max_task_rows(df.sparkSession):
        return _with_row_number(df.coalesce(1), order, by).withColumn(
            "place", col("place").cast("bigint")
        )
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    # One row per shuffle partition plus one per group, so the window and the broadcast are bounded in size.
    cumulative_count = F.sum(count("*")).over(Window.partitionBy(*by).orderBy("_range"))
    offsets_df = indexed_df.groupBy(*by, "_range").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    joined_df = indexed_df.join(broadcast(offsets_df), [*by, "_range"])
    return joined_df.select(*df.columns, (col("_id") + col("_shift")).alias("place"))
