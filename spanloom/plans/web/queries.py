"""Queries over stored web access logs."""

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.times import HOUR
from spanloom.functions.web import STATUS_FIELD, is_error_status, status_class
from spanloom.operators.aggregate import COUNT, Measure
from spanloom.operators.charts import breakdown, time_series
from spanloom.operators.web_traffic import (
    estimate_unique_clients,
    top_clients,
    top_paths,
    web_logs,
)
from spanloom.plans.columns import rename_bucket_to_hour
from spanloom.sources.tables import read_table


def _read_web_logs(spark: SparkSession, store: str) -> DataFrame:
    return web_logs(read_table(spark, store, "log_records"))


def web_top_paths(spark: SparkSession, store: str) -> DataFrame:
    """Return the 50 most requested paths, with their HTTP methods and error classes."""
    return top_paths(_read_web_logs(spark, store), 50)


def web_top_clients(spark: SparkSession, store: str) -> DataFrame:
    """Return the top 20 client addresses by request count."""
    return top_clients(_read_web_logs(spark, store), 20)


def web_status_distribution(spark: SparkSession, store: str) -> DataFrame:
    """Count requests per HTTP status, most frequent first."""
    return breakdown(_read_web_logs(spark, store), [STATUS_FIELD], requests=COUNT)


def web_errors_by_status(spark: SparkSession, store: str) -> DataFrame:
    """Count HTTP errors per hour and status."""
    series = time_series(
        _read_web_logs(spark, store),
        HOUR,
        [STATUS_FIELD],
        errors=Measure("count", where=is_error_status()),
    )
    return rename_bucket_to_hour(series).select(
        "hour_start", "status", status_class("status").alias("status_class"), "errors"
    )


def approx_unique_clients(spark: SparkSession, store: str) -> DataFrame:
    """Estimate the number of distinct web clients per hour, per day and overall."""
    return estimate_unique_clients(_read_web_logs(spark, store))
