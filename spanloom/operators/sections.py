"""Process large ordered datasets in range partitions, one task per range."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc_nulls_last,
    from_json,
    get,
    lit,
    nvl,
    row_number,
    when,
    xxhash64,
)

from spanloom.session import get_shuffle_parallelism, get_max_task_rows

_SAMPLES_PER_RANGE = 32

# This many ranges per task is enough to balance task sizes; more would not help.
_RANGES_PER_TASK = 16
_MAX_RANGES = 16_384

# Above this partition count, Spark sorts shuffle output, so output that exceeds task memory spills and is written twice.
_MAX_DIRECT_SHUFFLE_PARTITIONS = 200


def bisect_right_column(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements that are at most `value` in a sorted array of size `length`, using binary search."""
    steps = lit([2**power for power in reversed(range(length.bit_length()))]).cast(
        "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _to_bigint_key(sort_key: Sequence[Column]) -> list[Column]:
    return [nvl(column.cast("bigint"), lit(-(2**63))) for column in sort_key]


def _find_range_index(value: Column, boundaries: list[list[int]]) -> Column:
    return bisect_right_column(
        value, from_json(lit(str(boundaries)), "array<array<bigint>>"), len(boundaries)
    )


def range_partition_id(
    df: DataFrame, sort_key: Sequence[Column], row_count: int
) -> Column:
    """Return an ID, non-decreasing in `sort_key`, that splits about `row_count` rows into similarly sized ranges.

    Key columns must be integers; nulls sort first. Boundaries are sampled, so they adapt to the data
    distribution. They affect only how work is distributed.
    """
    spark = df.sparkSession
    num_ranges = min(
        math.ceil(row_count / get_max_task_rows(spark)),
        _RANGES_PER_TASK * get_shuffle_parallelism(spark),
        _MAX_RANGES,
    )
    if num_ranges <= 1:
        return lit(0)
    key_array = array(*_to_bigint_key(sort_key))
    sample_df = df.sample(
        min(num_ranges * _SAMPLES_PER_RANGE / row_count, 1.0), seed=0
    ).select(key_array)
    sampled_keys = sorted(sample_df.toArrow().column(0).to_pylist())
    boundaries = sampled_keys[:: max(len(sampled_keys) // num_ranges, 1)]
    return _find_range_index(key_array, boundaries)


def with_running_totals(
    df: DataFrame,
    group_col: str,
    range_col: str,
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a running total per group for each of `values`, including the current row.

    Each group is ordered by `range_col` and then by `order`. Each range is summed in its own task,
    offset by the total of the preceding ranges. Values must not be null.
    """
    df = df.withColumns(values)
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(range_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = df.groupBy(group_col, range_col).agg(
        *[F.sum(F.sum(name)).over(preceding_window).alias(name) for name in values],
        (F.count("*").over(preceding_window) > 0).alias("_is_carried"),
    )
    running_window = (
        Window.partitionBy(group_col, range_col)
        .orderBy(desc_nulls_last("_is_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined_df = df.unionByName(
        offsets_df.where("_is_carried"), allowMissingColumns=True
    )
    totals_df = combined_df.withColumns(
        {name: F.sum(name).over(running_window) for name in values}
    )
    return totals_df.where(col("_is_carried").isNull()).drop("_is_carried")


def number_rows_by_range(
    df: DataFrame, group_col: str, order: Sequence[str], batch_size: int
) -> DataFrame:
    """Add a 1-based row number `place` per group, and a range ID `section` that never splits `batch_size`-row batches.

    `group_col` should have low cardinality. The keys alone are numbered first to find the range boundaries, so full
    rows are shuffled only once, with one task per range. `order` must name integer columns that uniquely identify
    each row and are deterministic across reads of `df`.
    """
    spark, row_count = df.sparkSession, df.count()
    max_ranges = min(
        max(get_shuffle_parallelism(spark), _MAX_DIRECT_SHUFFLE_PARTITIONS), _MAX_RANGES
    )
    num_ranges = min(
        max(
            row_count / get_max_task_rows(spark), spark.sparkContext.defaultParallelism
        ),
        max_ranges,
    )
    rows_per_range = batch_size * max(math.ceil(row_count / num_ranges / batch_size), 1)
    sort_key = _to_bigint_key([col(name) for name in order])
    range_key = [xxhash64(group_col), *sort_key]

    keys_df = df.select(group_col, *order)
    ranged_keys_df = keys_df.withColumn(
        "section", range_partition_id(keys_df, range_key, row_count)
    )
    numbered_keys_df = with_running_totals(
        ranged_keys_df, group_col, "section", sort_key, place=lit(1)
    )
    range_starts_df = numbered_keys_df.where((col("place") - 1) % rows_per_range == 0)
    range_starts = sorted(
        range_starts_df.select(array(*range_key).alias("cut"), "place").collect()
    )

    range_id = _find_range_index(
        array(*range_key), [start.cut for start in range_starts[1:]]
    )
    partitioned_df = df.withColumn("section", range_id).repartitionById(
        max(len(range_starts), 1), "section"
    )
    offset = get(
        from_json(
            lit(str([start.place - 1 for start in range_starts])), "array<bigint>"
        ),
        "section",
    )
    return partitioned_df.withColumn(
        "place",
        offset + row_number().over(Window.partitionBy("section").orderBy(*sort_key)),
    )
