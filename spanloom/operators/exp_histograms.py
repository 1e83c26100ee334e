"""Exponential histograms: merging across scales, and quantiles.

At scale s, bucket i counts magnitudes in (b^i, b^(i+1)] with b = 2^(2^-s). Lowering the scale by one joins
buckets in pairs and loses no count, so points merge exactly at the least scale among them.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from spanloom.functions.fields import Fields, aliased_columns, join_key, resolve_fields
from spanloom.operators.histograms import array_sum, quantile_rank
from spanloom.operators.metric_series import with_previous_point
from spanloom.operators.skew import LookupTable
from spanloom.schemas import DELTA

_BUCKET_RANGE_SCHEMA = (
    "struct<sign int, offset bigint, counts array<bigint>, halvings int, weight int>"
)

# Column order is the tie-break order for points with the same series and timestamp.
_VALUE_COLUMNS = (
    "obs_count",
    "obs_sum",
    "exp_scale",
    "zero_count",
    "positive_offset",
    "positive_counts",
    "negative_offset",
    "negative_counts",
)


def _bucket_ranges(point: Column, weight: int) -> Column:
    """Return a point's negative, zero and positive bucket ranges as structs with a common schema.

    The `halvings` field is the number of downscaling steps needed to reach `merged_scale`.
    """
    # Cap the shift: indexes are 32-bit, so further downscaling has no effect and a larger shift would wrap around.
    scale_diff = least(point["exp_scale"] - col("merged_scale"), lit(40))
    ranges_by_sign = {
        -1: (point["negative_offset"], point["negative_counts"]),
        0: (lit(0), array(point["zero_count"])),
        1: (point["positive_offset"], point["positive_counts"]),
    }
    structs = [
        struct(lit(sign), *buckets, scale_diff, lit(weight))
        for sign, buckets in ranges_by_sign.items()
    ]
    return array(*[bucket_range.cast(_BUCKET_RANGE_SCHEMA) for bucket_range in structs])


def _merged_index(bucket_range: Column, position: Column | int) -> Column:
    return call_function(
        "shiftright", bucket_range["offset"] + position, bucket_range["halvings"]
    )


def _merged_count(bucket_range: Column, index: Column) -> Column:
    """Return the count in bucket `index` at the merged scale, or 0 if it lies outside `bucket_range`."""

    def to_array_position(bucket_index: Column) -> Column:
        position = (
            call_function("shiftleft", bucket_index, bucket_range["halvings"])
            - bucket_range["offset"]
        )
        return least(greatest(position, lit(0)), size(bucket_range["counts"])).cast(
            "int"
        )

    start = to_array_position(index)
    return array_sum(
        F.slice(bucket_range["counts"], start + 1, to_array_position(index + 1) - start)
    )


def _any_bucket_decreased(now: Column, before: Column) -> Column:
    """Check whether any bucket count decreased between two bucket ranges, compared at the merged scale."""
    indexes = sequence(
        _merged_index(before, 0), _merged_index(before, size(before["counts"]) - 1)
    )
    has_decreased = exists(
        indexes, lambda index: _merged_count(now, index) < _merged_count(before, index)
    )
    return (size(before["counts"]) > 0) & has_decreased


def _compute_bucket_contributions(
    points: DataFrame, by: Fields, since: datetime | None
) -> DataFrame:
    """Add each point's group minimum scale (`merged_scale`) and the bucket ranges it contributes (`added`).

    Deltas are not computed per point. Instead, the previous point's ranges are included with a weight of -1.
    """
    group_key = join_key(by).alias("_group")
    scale_lookup = LookupTable(
        points.groupBy(group_key).agg(F.min("exp_scale").alias("merged_scale")),
        ["_group"],
    )
    point = struct(*_VALUE_COLUMNS).alias("point")
    lagged_df = with_previous_point(
        points, ["temporality"], _VALUE_COLUMNS, since
    ).select("*", group_key, point)
    range_columns = {
        "now": _bucket_ranges(col("point"), 1),
        "before": _bucket_ranges(col("previous"), -1),
    }
    contributions = (
        when(col("temporality") == DELTA, col("now"))
        .when(col("previous").isNull(), None)
        .when(
            array_contains(zip_with("now", "before", _any_bucket_decreased), True),
            col("now"),
        )
        .otherwise(concat("now", "before"))
    )
    return (
        scale_lookup.join_to(lagged_df)
        .withColumns(range_columns)
        .withColumn("added", contributions)
    )


def merge_exp_histograms(
    points: DataFrame, by: Fields, split_by: Fields = (), since: datetime | None = None
) -> DataFrame:
    """Merge points into one row per group and bucket, with `merged_scale`, `sign` (-1, 0 or 1), `index` and `count`.

    `by` must be constant within a series and determines the scale; `split_by`, such as a time bucket, subdivides
    those groups. A cumulative point contributes its delta, its full counts if any bucket decreased (a reset), or
    nothing if it is the first in its series. Points that contribute nothing produce a row with a null `index`,
    so every group is preserved. Points before `since` are used only for lookback.
    """
    keys = [*resolve_fields(by), *resolve_fields(split_by), "merged_scale"]
    points = _compute_bucket_contributions(points, by, since).select(
        *aliased_columns(by), *aliased_columns(split_by), "merged_scale", "added"
    )
    ranges_df = points.select(*keys, explode_outer("added").alias("side"))
    buckets_df = ranges_df.select(
        *keys, "side", posexplode_outer("side.counts").alias("position", "count")
    )
    index = _merged_index(col("side"), col("position")).alias("index")
    return buckets_df.groupBy(*keys, "side.sign", index).agg(
        expr("coalesce(sum(count * side.weight), 0) AS count")
    )


def compute_exp_quantiles(
    buckets_df: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    """Compute the `total` and quantiles for each group returned by `merge_exp_histograms`.

    Quantiles are null for groups without observations. Each window partition holds one row per bucket,
    so its size is bounded by the scale regardless of the number of points.
    """
    keys = [
        name for name in buckets_df.columns if name not in ("sign", "index", "count")
    ]
    sign = col("sign")
    index = col("index")
    count = col("count")
    group_window = Window.partitionBy(*keys)
    inner_bound, outer_bound = (
        F.pow(2.0, (index + step) * F.pow(2.0, -col("merged_scale"))) * sign
        for step in (0, 1)
    )
    cumulative_df = buckets_df.withColumns(
        {
            "total": F.sum(count).over(group_window),
            "below": F.sum(count).over(group_window.orderBy(sign, sign * index))
            - count,
            "lower": when(sign == 0, 0.0).otherwise(least(inner_bound, outer_bound)),
            "upper": when(sign == 0, 0.0).otherwise(greatest(inner_bound, outer_bound)),
        }
    )

    def interpolate_quantile(level: float) -> Column:
        rank_in_bucket = quantile_rank(level, col("total")) - col("below")
        is_target_bucket = (
            (count > 0)
            & (rank_in_bucket <= count)
            & ((rank_in_bucket > 0) | (col("below") == 0))
        )
        value = (
            col("lower")
            + (col("upper") - col("lower")) * rank_in_bucket.cast("double") / count
        )
        return F.max(when(is_target_bucket, value))

    return cumulative_df.groupBy(*keys, "total").agg(
        *[interpolate_quantile(level).alias(name) for name, level in levels.items()]
    )
