"""Skew-aware joins and window operations for data in which one key holds a large share of the rows.

Hot keys are common in telemetry: a never-ending trace, a parent with millions of children, a runaway series.
They are detected up front, so regular keys keep the cheapest plan and only hot keys incur the cost of splitting.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    create_map,
    desc,
    explode,
    lag,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spanloom.operators.sections import range_partition_id
from spanloom.operators.sizing import MaterializedTable
from spanloom.session import get_shuffle_parallelism, get_max_task_rows

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLES_PER_SALT_BUCKET = 32

# Each key beyond this limit holds less than 1/_MAX_HOT_KEYS of the rows, so they balance out like regular keys.
_MAX_HOT_KEYS = 8_192

# Caps the number of times salting replicates a single row.
_MAX_SALT_BUCKETS = 8_192

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Skew:
    """Hot key profile: `shares` maps the hash of each key too large for one task to its salt bucket count."""

    keys: Sequence[str]
    shares: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Skew":
        """Detect hot keys from a small sample of `rows`. Sampling affects only partitioning, never results."""
        max_task_rows = get_max_task_rows(rows.sparkSession)
        samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, max_task_rows)
        key_counts = (
            rows.sample(samples_per_bucket / max_task_rows, seed=0)
            .groupBy(xxhash64(*keys))
            .count()
        )
        hot_keys = (
            key_counts.where(col("count") > samples_per_bucket)
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        return cls(
            keys,
            {
                key_hash: math.ceil(count / samples_per_bucket)
                for key_hash, count in hot_keys.collect()
            },
        )

    def key_hash(self) -> Column:
        return xxhash64(*self.keys)

    def is_hot(self) -> Column:
        return self.key_hash().isin(list(self.shares))

    def share_count(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 for regular keys."""
        map_entries = [
            lit(number).cast("bigint")
            for entry in self.shares.items()
            for number in entry
        ]
        num_buckets = least(
            create_map(*map_entries)[self.key_hash()], lit(_MAX_SALT_BUCKETS)
        ).cast("int")
        return when(self.is_hot(), num_buckets).otherwise(1)

    def route(
        self, rows: DataFrame, regular_fn: Transform, hot_fn: Transform
    ) -> DataFrame:
        """Transform regular and hot keys separately and union the results, which must have the same columns."""
        if not self.shares:
            return regular_fn(rows)
        return regular_fn(rows.where(~self.is_hot())).unionByName(
            hot_fn(rows.where(self.is_hot()))
        )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, skew: Skew, how: str = "inner"
) -> DataFrame:
    """Join on `skew.keys`, salting the hot keys in `rows` and replicating their `lookup_df` rows for each salt.

    `how` is inner, left, left_semi or left_anti. The salt is derived from the input partition ID: unlike a random
    number it is stable across task retries, and unlike a row hash it also spreads identical rows.
    """
    join_keys = list(skew.keys)
    if not skew.shares:
        return rows.join(lookup_df, join_keys, how)
    num_buckets = skew.share_count()
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_buckets)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def join_with_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with an aggregate grouped by the same keys, allowing AQE to split skewed partitions at runtime.

    AQE does so only if both sides come directly from a shuffle. Coalescing without reducing the partition count
    discards the aggregate's known output partitioning, which forces that shuffle.
    """
    return rows.join(
        agg_df.coalesce(max(get_shuffle_parallelism(rows.sparkSession), 2)), keys, how
    )


class LookupTable(MaterializedTable):
    """A table that is materialized once and joined to larger ones, using a broadcast join if it is small enough."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], **aggregates: Column):
        super().__init__(rows, **aggregates)
        self._keys = list(keys)

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `rows` as the left side."""
        if self.fits_broadcast:
            return rows.join(self.for_join(), self._keys, how)
        return salted_join(rows, self.rows, Skew.of(rows, self._keys), how)


def look_back(rows: DataFrame, skew: Skew, order_col: str, value_col: str) -> DataFrame:
    """Compute the running maximum over preceding rows, partitioned by `skew.keys` and ordered by `order_col`.

    Returns one row per key and `order_col`, with its maximum `value_col` and with `earlier`: the maximum over
    all preceding rows, or null for the first. If the value is a struct whose first field is the ordering column,
    `earlier` is the previous row's value.

    Regular keys need one shuffle and one sort. Hot keys are range-partitioned by row count, and each range is
    seeded with the maximum of the preceding ranges. `order_col` must be an integer or a struct of integers.
    """
    keys = list(skew.keys)

    def compute_running_max(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            asc_nulls_first(order_col), desc(value_col)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        windowed_df = df.select(
            *keys,
            order_col,
            value_col,
            F.max(value_col).over(preceding_window).alias("earlier"),
            lag(order_col).over(window).eqNullSafe(col(order_col)).alias("_repeats"),
        )
        return windowed_df.where(col(order_col).isNotNull() & ~col("_repeats")).drop(
            "_repeats"
        )

    def compute_running_max_by_range(hot_df: DataFrame) -> DataFrame:
        order_type = hot_df.schema[order_col].dataType
        sort_cols = (
            [f"{order_col}.{name}" for name in order_type.names]
            if isinstance(order_type, StructType)
            else [order_col]
        )
        estimated_rows = sum(skew.shares.values()) * get_max_task_rows(
            hot_df.sparkSession
        )
        range_id = range_partition_id(
            hot_df, [skew.key_hash(), *map(col, sort_cols)], estimated_rows
        )
        ranged_df = (
            hot_df.groupBy(*keys, order_col)
            .agg(F.max(value_col).alias(value_col))
            .withColumn("_slice", range_id)
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeds_df = ranged_df.groupBy(*keys, "_slice").agg(
            F.max(F.max(value_col)).over(preceding_window).alias(value_col)
        )
        return compute_running_max(
            ranged_df.unionByName(seeds_df, allowMissingColumns=True), *keys, "_slice"
        )

    return skew.route(
        rows.select(*keys, order_col, value_col),
        lambda df: compute_running_max(df, *keys),
        compute_running_max_by_range,
    )
