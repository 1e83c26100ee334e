"""Queries over the five metric tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from spanloom.functions.predicates import equals
from spanloom.functions.times import HOUR, utc_date
from spanloom.operators.charts import with_bucket
from spanloom.operators.combine import (
    union_with_source_label,
    create_keys_df,
    union_by_name,
)
from spanloom.operators.counters import (
    is_valid_metric_point,
    aggregate_gauge_series,
    compute_point_increases,
    aggregate_rate_series,
)
from spanloom.operators.exp_histograms import (
    compute_exp_quantiles,
    merge_exp_histograms,
)
from spanloom.operators.histograms import (
    with_bucket_quantiles,
    compute_histogram_deltas,
    merge_histograms,
)
from spanloom.operators.metric_series import with_labels
from spanloom.operators.summaries import get_latest_quantiles, aggregate_observations
from spanloom.plans.columns import rename_bucket_to_hour
from spanloom.sources.tables import read_signal, read_table

QUANTILE_LEVELS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_METRIC_KEY = ["metric_name", "service_name"]
_LABEL_COLUMNS = ["resource_labels", "point_labels"]


def gauge_series_by_service(spark: SparkSession, store: str) -> DataFrame:
    """Compute hourly point count and mean, min, max and latest CPU utilization per service and CPU state."""
    group_keys = {"service_name": "service_name", "cpu_state": "point_attributes.state"}
    aggregations = {
        "point_count": "count",
        "avg_val": "avg",
        "min_val": "min",
        "max_val": "max",
        "last_val": "last_value",
    }
    series = aggregate_gauge_series(
        read_table(spark, store, "metrics_gauge"),
        "system.cpu.utilization",
        HOUR,
        group_keys,
        **aggregations
    )
    return rename_bucket_to_hour(series).select(
        "hour_start", *group_keys, *aggregations
    )


def counter_deltas(spark: SparkSession, store: str) -> DataFrame:
    """Compute the increase and rate for each sum point, handling counter resets."""
    points = with_labels(
        compute_point_increases(read_table(spark, store, "metrics_sum"))
    )
    value_columns = ("metric_value", "increase", "per_second")
    return points.select(
        *_METRIC_KEY,
        "temporality",
        "is_monotonic",
        *_LABEL_COLUMNS,
        "ts_ns",
        *value_columns
    )


def counter_rates(spark: SparkSession, store: str) -> DataFrame:
    """Compute the hourly increase and rate of each counter per service, such as network bytes per second."""
    return rename_bucket_to_hour(
        aggregate_rate_series(
            read_table(spark, store, "metrics_sum").where("is_monotonic"),
            HOUR,
            _METRIC_KEY,
        )
    )


def histogram_deltas(spark: SparkSession, store: str) -> DataFrame:
    """Convert each histogram point to delta counts, handling resets."""
    points = with_labels(
        compute_histogram_deltas(read_table(spark, store, "metrics_histogram"))
    )
    delta_columns = ("delta_counts", "delta_sum", "was_reset")
    return points.select(
        *_METRIC_KEY,
        "temporality",
        "explicit_bounds",
        *_LABEL_COLUMNS,
        "ts_ns",
        *delta_columns
    )


def merged_histograms(spark: SparkSession, store: str) -> DataFrame:
    """Merge histograms across hosts into a daily distribution per metric and service."""
    deltas = compute_histogram_deltas(read_table(spark, store, "metrics_histogram"))
    return merge_histograms(
        deltas.withColumn("event_date", utc_date()), [*_METRIC_KEY, "event_date"]
    )


def histogram_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Compute hourly latency percentiles per RPC service from an explicit-bucket histogram."""
    points = read_table(spark, store, "metrics_histogram").where(
        equals("metric_name", "rpc.server.duration")
    )
    merged = merge_histograms(
        compute_histogram_deltas(points),
        with_bucket(["point_attributes.rpc.service"], HOUR),
    )
    return rename_bucket_to_hour(with_bucket_quantiles(merged, QUANTILE_LEVELS)).drop(
        "bucket_counts", "mean"
    )


def histogram_quantiles_by_service(spark: SparkSession, store: str) -> DataFrame:
    """Compute all-time percentiles of each explicit-bucket histogram per reporting service."""
    merged = merge_histograms(
        compute_histogram_deltas(read_table(spark, store, "metrics_histogram")),
        _METRIC_KEY,
    )
    return with_bucket_quantiles(merged, QUANTILE_LEVELS).drop("bucket_counts", "mean")


def exp_histogram_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Percentiles per metric and service, from exponential histograms of mixed scales."""
    return compute_exp_quantiles(
        merge_exp_histograms(
            read_table(spark, store, "metrics_exp_histogram"), _METRIC_KEY
        ),
        QUANTILE_LEVELS,
    )


def histogram_throughput(spark: SparkSession, store: str) -> DataFrame:
    """Compute hourly count, sum and mean per service for each explicit or exponential histogram, ignoring bucket layout."""
    totals_by_type = {
        metric_type: aggregate_observations(
            read_signal(spark, store, "metric", metric_type), HOUR, _METRIC_KEY
        )
        for metric_type in ("histogram", "exponential histogram")
    }
    return rename_bucket_to_hour(union_with_source_label(totals_by_type, "metric_type"))


def summary_series(spark: SparkSession, store: str) -> DataFrame:
    """Compute the hourly count, sum and mean of each summary metric per service."""
    return rename_bucket_to_hour(
        aggregate_observations(
            read_table(spark, store, "metrics_summary"), HOUR, _METRIC_KEY
        )
    )


def summary_latest_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Return the latest reported quantiles for each summary series."""
    quantiles = with_labels(
        get_latest_quantiles(read_table(spark, store, "metrics_summary"))
    )
    return quantiles.select(
        *_METRIC_KEY, *_LABEL_COLUMNS, "ts_ns", "quantile_level", "quantile_value"
    )
