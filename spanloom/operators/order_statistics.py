"""Exact order statistics and quantiles for groups of any size.

Spark's `percentile` collects all of a group's values in one task's memory. This module instead counts each
group into bins of adjacent values. Only bins that contain a target position are expanded, and they are split
further until each fits in a task. Only counts and values from those bins are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
    when,
)

from spanloom.functions.fields import join_key
from spanloom.functions.predicates import any_of
from spanloom.operators.skew import LookupTable
from spanloom.session import get_max_task_rows

# The initial bins are logarithmic and about 3% wide: a few hundred for latencies, and always fewer than 46,000.
_BINS_PER_LOG_UNIT = 32

# An oversized bin is split into this many equal-width sub-bins.
_NUM_SUB_BINS = 4_096

PositionsFn = Callable[[Column], Sequence[Column]]


def _bin_contains(position: Column) -> Column:
    return position.between(col("before"), col("before") + col("size") - 1)


def _refine_target_bins(
    values_df: DataFrame, sub_bin: Column, positions: PositionsFn
) -> DataFrame:
    """Split each bin by `sub_bin` and keep the sub-bins that contain a target position.

    A bin is identified by `group` and `before`, the number of the group's values below it. The group
    size `n` is null until the first split computes it. Each `value` represents `size` equal values.
    """
    bin_window = Window.partitionBy("group", "before").orderBy("piece")
    full_bin_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sub_bins_df = values_df.groupBy("group", "n", "before", sub_bin.alias("piece")).agg(
        F.sum("size").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    with_offsets_df = sub_bins_df.withColumns(
        {
            "n": coalesce("n", F.sum("size").over(full_bin_window)),
            "before": col("before") + F.sum("size").over(bin_window) - col("size"),
        }
    )
    return with_offsets_df.drop("piece").where(
        any_of(*map(_bin_contains, positions(col("n"))))
    )


def logarithmic_band(number: Column) -> Column:
    """Return a log-scale bin index, suited to latencies. Epoch times fall into few bins, so prefer equal-width ones."""
    return floor(
        signum(number) * log1p(F.abs(number.cast("double"))) * _BINS_PER_LOG_UNIT
    )


def select_order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: PositionsFn,
    band: Callable[[Column], Column] = logarithmic_band,
) -> DataFrame:
    """Select the values at the given 0-based positions of each group's sorted, non-null, finite values.

    `positions` maps the value count to the target positions, and `band` assigns the initial bins. Returns the keys
    as the struct `group`, the count `n`, and `picked`, an array with one value per position. Groups with no values
    are omitted. The input is scanned once per split plus once more; only the target bins are materialized.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    keyed_df = df.where(col(value_col).isNotNull()).select(
        join_key(group_cols).alias("group"), col(value_col).alias("value")
    )
    values_df = keyed_df.selectExpr(
        "group", "bigint(NULL) AS n", "0L AS before", "value", "1L AS size"
    )
    is_oversized = (col("size") > get_max_task_rows(df.sparkSession)) & (low < high)
    sub_bin, needs_split = band(value), True
    while needs_split:
        target_bins_df = _refine_target_bins(values_df, sub_bin, positions).withColumn(
            "band", band(low)
        )
        bin_lookup = LookupTable(
            target_bins_df, ["group", "band"], crowded=count_if(is_oversized)
        )
        expanded_df = bin_lookup.join_to(
            keyed_df.withColumn("band", band(value))
        ).where(value.between(low, high) & (low < high))
        single_value_bins_df = bin_lookup.rows.where(low == high).withColumn(
            "value", low
        )
        values_df = expanded_df.withColumn("size", lit(1)).unionByName(
            single_value_bins_df
        )
        sub_bin = floor(try_divide(value - low, high - low) * _NUM_SUB_BINS)
        needs_split = bin_lookup.figures["crowded"]
    selected_values = [
        F.max(when(_bin_contains(position), low)) for position in positions(col("n"))
    ]
    final_bins_df = _refine_target_bins(
        values_df.repartition("group"), value, positions
    )
    return final_bins_df.groupBy("group", "n").agg(
        array(*selected_values).alias("picked")
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group, one column per entry of `levels`, matching Spark's `percentile`."""

    def get_bounding_positions(n: Column) -> list[Column]:
        return [
            round_fn((n - 1) * level)
            for level in levels.values()
            for round_fn in (floor, ceil)
        ]

    def interpolate(index: int, level: float) -> Column:
        position = (col("n") - 1) * level
        lower, upper = (
            col("picked")[2 * index + offset].cast("double") for offset in (0, 1)
        )
        interpolated = (ceil(position) - position) * lower + (
            position - floor(position)
        ) * upper
        return when(lower == upper, lower).otherwise(interpolated)

    quantiles = [
        interpolate(index, level).alias(name)
        for index, (name, level) in enumerate(levels.items())
    ]
    return select_order_statistics(
        df, group_cols, value_col, get_bounding_positions
    ).select(*[f"group.{key}" for key in group_cols], *quantiles)
