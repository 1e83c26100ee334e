"""Gauge and sum metrics: value aggregations, increases and rates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from spanloom.functions.fields import Fields
from spanloom.functions.numbers import is_finite
from spanloom.functions.predicates import equals
from spanloom.functions.times import SECOND, to_nanoseconds
from spanloom.operators.aggregate import Measure, aggregate
from spanloom.operators.charts import time_series, with_bucket
from spanloom.operators.metric_series import with_previous_point
from spanloom.schemas import DELTA


def is_valid_metric_point(metric_name: str) -> Column:
    """Return a predicate matching the gauge or sum points of `metric_name` that have a finite value."""
    return equals("metric_name", metric_name) & is_finite("metric_value")


def aggregate_gauge_series(
    points: DataFrame,
    metric_name: str,
    bucket: timedelta | None,
    by: Fields = (),
    /,
    **aggregations: str,
) -> DataFrame:
    """Aggregate the raw values of a gauge, or of a sum treated as a gauge.

    `aggregations` maps output column names to aggregate function names.
    """
    measures = {
        name: Measure(fn, None if fn == "count" else "metric_value")
        for name, fn in aggregations.items()
    }
    return aggregate(
        points.where(is_valid_metric_point(metric_name)),
        with_bucket(by, bucket),
        **measures,
    )


def counter_increase(value: Column, previous: Column, is_monotonic: Column) -> Column:
    """Return the change in a cumulative counter, or its current value if it is monotonic and decreased (a reset)."""
    return when(is_monotonic & (value < previous), value).otherwise(value - previous)


def compute_point_increases(
    points: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Add the `increase` and `per_second` rate since the previous point to each sum point with a finite value.

    Both are null for the first point of a cumulative series; only the rate is null for the first point of a delta
    series. Points before `since` are used only for lookback.
    """
    valid_df = points.where(is_finite("metric_value"))
    lagged_df = with_previous_point(
        valid_df, ["temporality", "is_monotonic"], ["metric_value"], since
    )
    value = col("metric_value")
    cumulative_increase = counter_increase(
        value, col("previous.metric_value"), col("is_monotonic")
    )
    increase = when(col("temporality") == DELTA, value).otherwise(cumulative_increase)
    elapsed_seconds = (col("ts_ns") - col("previous.ts_ns")) / to_nanoseconds(SECOND)
    return lagged_df.withColumns(
        {"increase": increase, "per_second": increase / elapsed_seconds}
    ).drop("previous")


def aggregate_rate_series(
    points: DataFrame, bucket: timedelta, by: Fields = ()
) -> DataFrame:
    """Sum `increase` across series per group and time bucket, and divide by the bucket width to get `per_second`.

    Each increase is attributed entirely to its own point's bucket, regardless of the gap since the previous point.
    """
    increases_df = compute_point_increases(points).where(col("increase").isNotNull())
    totals_df = time_series(
        increases_df, bucket, by, increase=Measure("sum", "increase")
    )
    return totals_df.withColumn("per_second", col("increase") / bucket.total_seconds())
