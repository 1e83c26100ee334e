"""Helpers shared by all metric types: series keys and previous-point lookup."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_entries, struct, xxhash64

from spanloom.functions.attributes import labels, sorted_entries
from spanloom.functions.times import from_nanos, to_nanoseconds
from spanloom.operators.skew import Skew, look_back

_ATTRIBUTE_MAP_COLUMNS = ("resource_attributes", "point_attributes")


def series_key(*identity_cols: str) -> Column:
    """Build the series key from the metric, service, `identity_cols` and both attribute maps, ignoring entry order."""
    sorted_attributes = [
        sorted_entries(name).alias(name) for name in _ATTRIBUTE_MAP_COLUMNS
    ]
    return struct(
        "metric_name", "service_name", *identity_cols, *sorted_attributes
    ).alias("series")


def unpack_series_key(df: DataFrame) -> DataFrame:
    """Expand a `series_key` struct back into its original columns."""
    unpacked_df = df.select(
        "series.*", *[name for name in df.columns if name != "series"]
    )
    return unpacked_df.withColumns(
        {name: map_from_entries(name) for name in _ATTRIBUTE_MAP_COLUMNS}
    )


def with_labels(points: DataFrame) -> DataFrame:
    """Add `resource_labels` and `point_labels`, the two attribute maps formatted as strings."""
    return points.withColumns(
        {
            name.replace("attributes", "labels"): labels(name)
            for name in _ATTRIBUTE_MAP_COLUMNS
        }
    )


def with_previous_point(
    points: DataFrame,
    identity_cols: Sequence[str],
    value_cols: Sequence[str],
    since: datetime | None = None,
) -> DataFrame:
    """Deduplicate points by series and time, and add `previous`, a struct of the prior `ts_ns` and `value_cols`.

    Among points with the same `ts_ns`, the greatest by `value_cols` is kept, preferring one whose `ts` matches
    `ts_ns`, so duplicates and arrival order do not affect the result. Points before `since` are used only as
    predecessors, and each task pre-aggregates them to the latest point per series before the shuffle.
    """
    point = struct(
        "ts_ns",
        *value_cols,
        (col("ts") == from_nanos("ts_ns")).alias("_times_agree"),
        "ts"
    )
    # Put the hash first so that sorting can distinguish series without comparing their attributes.
    series_cols = ["series_hash", "series"]
    keyed_df = points.select(series_key(*identity_cols), "ts_ns", point.alias("point"))
    keyed_df = keyed_df.withColumn("series_hash", xxhash64("series"))
    is_in_period = lit(True) if since is None else col("ts_ns") >= to_nanoseconds(since)
    window_input_df = keyed_df.where(is_in_period)
    skew = Skew.of(window_input_df, series_cols)
    if since is not None:
        baseline_df = (
            keyed_df.where(~is_in_period)
            .groupBy(*series_cols)
            .agg(F.max("point").alias("point"))
        )
        window_input_df = window_input_df.unionByName(
            baseline_df.withColumn("ts_ns", col("point.ts_ns"))
        )
    lagged_df = look_back(window_input_df, skew, "ts_ns", "point").where(is_in_period)
    return unpack_series_key(
        lagged_df.select("series", "point.*", col("earlier").alias("previous")).drop(
            "_times_agree"
        )
    )
