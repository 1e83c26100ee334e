"""Union and join helpers for combining DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

Tables = Mapping[str, DataFrame]


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_label(tables: Tables, label_column: str) -> DataFrame:
    """Union tables, adding the source table name as the first column."""
    return union_by_name(
        [df.select(lit(name).alias(label_column), "*") for name, df in tables.items()]
    )


def create_keys_df(
    spark: SparkSession, column: str, keys: Sequence[str | int]
) -> DataFrame:
    """Create a DataFrame with one row per key. Union it with an aggregation's input to preserve empty groups."""
    return spark.range(0, 1, 1, numPartitions=1).select(
        explode(lit(list(keys))).alias(column)
    )


def full_outer_join_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join in a single shuffle. Each input must have at most one row per key."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_by_name(dfs)
    return union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in union_df.columns if name not in keys]
    )
