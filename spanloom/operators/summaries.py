"""Observation counts and sums for summary and histogram metrics, and the quantiles reported by summaries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, size, struct, try_divide, when

from spanloom.functions.fields import Fields, aliased_columns
from spanloom.operators.charts import with_bucket
from spanloom.operators.metric_series import (
    series_key,
    unpack_series_key,
    with_previous_point,
)
from spanloom.schemas import CUMULATIVE, DELTA


def aggregate_observations(
    points: DataFrame,
    bucket: timedelta | None,
    by: Fields = (),
    since: datetime | None = None,
) -> DataFrame:
    """Return the number of new `observations`, their `total` and their `mean` per group and time bucket.

    The first point of a cumulative series contributes nothing. A drop in count is a counter reset, so that point
    contributes its full value. The mean covers only observations with a reported sum. Points before `since`
    contribute nothing.
    """
    if "temporality" not in points.columns:
        points = points.withColumn("temporality", lit(CUMULATIVE))
    is_delta = col("temporality") == DELTA
    lagged_points = with_previous_point(
        points, ["temporality"], ["obs_count", "obs_sum"], since
    )
    is_delta_or_reset = is_delta | (col("obs_count") < col("previous.obs_count"))
    count_delta, sum_delta = (
        when(is_delta_or_reset, col(name)).otherwise(col(name) - col("previous")[name])
        for name in ("obs_count", "obs_sum")
    )
    contributing_points = lagged_points.where(is_delta | col("previous").isNotNull())
    return contributing_points.groupBy(*aliased_columns(with_bucket(by, bucket))).agg(
        F.sum(count_delta).alias("observations"),
        F.sum(sum_delta).alias("total"),
        try_divide(
            F.sum(sum_delta), F.sum(when(sum_delta.isNotNull(), count_delta))
        ).alias("mean"),
    )


def get_latest_quantiles(points: DataFrame) -> DataFrame:
    """Return the latest quantiles of each series, one per row. Quantiles from different senders cannot be merged."""
    quantile_points = points.where(size("quantiles") > 0)
    latest_points = quantile_points.groupBy(series_key()).agg(
        F.max(struct("ts_ns", "obs_count", "quantiles")).alias("point")
    )
    return unpack_series_key(
        latest_points.select("series", "point.ts_ns", inline("point.quantiles"))
    )
