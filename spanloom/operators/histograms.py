"""Explicit-bucket histograms: per-interval deltas, merging and quantiles."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from spanloom.functions.fields import Fields, aliased_columns, let, resolve_fields
from spanloom.operators.metric_series import with_previous_point
from spanloom.schemas import DELTA


def array_sum(counts: Column | str) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def quantile_rank(level: float, total: Column) -> Column:
    """Return the rank of a quantile among `total` observations, as a decimal so that comparisons to counts are exact."""
    return lit(Decimal(str(level))) * total


def compute_histogram_deltas(
    points: DataFrame, since: datetime | None = None, watch_total: bool = False
) -> DataFrame:
    """Compute `delta_counts`, `delta_sum` and `was_reset` for each point relative to the previous one.

    Bounds are part of the series key, so changing them starts a new series. The first point of a cumulative
    series is dropped. A decrease in any bucket, or in `obs_count` if `watch_total` is set, is treated as a
    counter reset, and the point's full values become the delta. Points whose number of buckets does not match
    their bounds are dropped. Points before `since` are used only for lookback.
    """
    valid_df = points.where(size("bucket_counts") == size("explicit_bounds") + 1)
    series_keys = ["temporality", "explicit_bounds"]
    value_columns = ["obs_count", "bucket_counts", "obs_sum"]
    is_delta = col("temporality") == DELTA
    lagged_df = with_previous_point(valid_df, series_keys, value_columns, since).where(
        is_delta | col("previous").isNotNull()
    )
    bucket_diffs = zip_with(
        "bucket_counts",
        "previous.bucket_counts",
        lambda current, previous: current - previous,
    )
    has_decreased = (array_min("rises") < 0) | (
        lit(watch_total) & (col("obs_count") < col("previous.obs_count"))
    )
    flagged_df = lagged_df.withColumn("rises", bucket_diffs).withColumn(
        "was_reset", ~is_delta & has_decreased
    )
    is_delta_or_reset = is_delta | col("was_reset")
    obs_sum = col("obs_sum")
    delta_columns = {
        "delta_counts": when(is_delta_or_reset, col("bucket_counts")).otherwise(
            col("rises")
        ),
        "delta_sum": when(is_delta_or_reset, obs_sum).otherwise(
            obs_sum - col("previous.obs_sum")
        ),
    }
    return flagged_df.withColumns(delta_columns).drop("previous", "rises")


def merge_histograms(deltas_df: DataFrame, by: Fields) -> DataFrame:
    """Sum `compute_histogram_deltas` output into one histogram per group and bounds, with its `total` and `mean`.

    Buckets are exploded into rows so that any number of points can be partially aggregated before the shuffle.
    The mean includes only observations whose sum was reported.
    """
    keys = [*resolve_fields(by), "explicit_bounds"]
    exploded_counts = posexplode("delta_counts").alias("position", "count")
    buckets_df = (
        deltas_df.select(
            *aliased_columns(by), "explicit_bounds", "delta_sum", exploded_counts
        )
        .groupBy(*keys, "position")
        .agg(
            F.sum("count").alias("count"),
            F.sum(when(col("delta_sum").isNotNull(), col("count"))).alias(
                "count_with_sum"
            ),
            F.sum(when(col("position") == 0, col("delta_sum"))).alias("sum"),
        )
    )
    return buckets_df.groupBy(*keys).agg(
        # The collected list is bounded: it holds one element per bucket.
        sort_array(collect_list(struct("position", "count")))["count"].alias(
            "bucket_counts"
        ),
        F.sum("count").alias("total"),
        try_divide(F.sum("sum"), F.sum("count_with_sum")).alias("mean"),
    )


def bucket_quantile(level: float) -> Column:
    """Estimate a quantile of a merged histogram, or null if it has no observations. See `with_bucket_quantiles`."""
    bounds = col("explicit_bounds")
    counts = col("bucket_counts")
    target_rank = quantile_rank(level, col("total"))
    cumulative_counts = transform(
        counts, lambda _, index: array_sum(F.slice(counts, 1, index + 1))
    )
    counts_below_rank = F.filter(
        cumulative_counts, lambda count: (count < target_rank) | (count == 0)
    )

    def interpolate(preceding_counts: Column) -> Column:
        index = size(preceding_counts)
        lower = coalesce(get(bounds, index - 1), lit(0.0))
        upper = coalesce(get(bounds, index), lower)
        rank_in_bucket = (
            target_rank - coalesce(array_max(preceding_counts), lit(0))
        ).cast("double")
        return lower + (upper - lower) * rank_in_bucket / get(counts, index)

    return let(counts_below_rank, interpolate)


def with_bucket_quantiles(
    histograms: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    """Add one quantile column per entry in `levels`, dropping merged histograms without bounds or observations.

    Quantiles are linearly interpolated within a bucket. The first bucket starts at 0, and a quantile in the
    overflow bucket is reported as the last bound.
    """
    valid_df = histograms.where((col("total") > 0) & (size("explicit_bounds") > 0))
    return valid_df.withColumns(
        {name: bucket_quantile(level) for name, level in levels.items()}
    )
