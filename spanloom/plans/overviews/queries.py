"""Queries that compute complete dashboards."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spanloom import dashboards
from spanloom.functions.times import ALL_TIME, HOUR, MINUTE, Period
from spanloom.operators.charts import BUCKET_COLUMN
from spanloom.plans.columns import rename_bucket_to_hour
from spanloom.reports import report

INCIDENT_PERIOD = Period(
    datetime(2025, 6, 4, 8, 10, tzinfo=UTC), datetime(2025, 6, 4, 11, 40, tzinfo=UTC)
)
MORNING_PERIOD = Period(
    datetime(2025, 6, 4, tzinfo=UTC), datetime(2025, 6, 4, 12, tzinfo=UTC)
)


def checkout_dashboard(spark: SparkSession, store: str) -> DataFrame:
    """Compute the twelve tiles of the checkout dashboard from spans, logs and gauges."""
    return rename_bucket_to_hour(dashboards.render(spark, store, dashboards.checkout()))


def web_access_dashboard(spark: SparkSession, store: str) -> DataFrame:
    """Compute the nine tiles of the web access dashboard."""
    return rename_bucket_to_hour(
        dashboards.render(spark, store, dashboards.web_access())
    )


def system_metrics_dashboard(spark: SparkSession, store: str) -> DataFrame:
    """Compute the eight tiles of the system metrics dashboard."""
    return rename_bucket_to_hour(
        dashboards.render(spark, store, dashboards.system_metrics())
    ).drop("group_name")


def frontend_performance_dashboard(spark: SparkSession, store: str) -> DataFrame:
    """Compute the seven tiles of the frontend performance dashboard."""
    return rename_bucket_to_hour(
        dashboards.render(spark, store, dashboards.service_performance("frontend"))
    )


def all_services_overview(spark: SparkSession, store: str) -> DataFrame:
    """Compute request, failure and error log counts and hourly latency for every service in the data."""
    return rename_bucket_to_hour(dashboards.render_all_services(spark, store))


def saved_series_report(
    spark: SparkSession, store: str, period: Period = ALL_TIME, bucket: timedelta = HOUR
) -> DataFrame:
    """Compute all saved dashboards from their stored definitions as a single long-format table."""
    return rename_bucket_to_hour(
        dashboards.render_saved(spark, store, period=period, bucket=bucket)
    )


def incident_dashboard(
    spark: SparkSession,
    store: str,
    period: Period = INCIDENT_PERIOD,
    bucket: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Build a labelled incident report for a period, with a KPI, ratios, a sorted table and a log search."""
    tiles = report(spark, store, dashboards.incident(), period, bucket)
    return tiles.select(
        "tile",
        BUCKET_COLUMN,
        "service_name",
        "place",
        "ts",
        "severity_text",
        "detail",
        "figure",
        "label",
    )


def metric_tiles_dashboard(
    spark: SparkSession,
    store: str,
    period: Period = MORNING_PERIOD,
    bucket: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Compute a rate, a ratio, a percentile and two means from cumulative metrics, with a complete first time bucket."""
    tiles = report(spark, store, dashboards.runtime_metrics(), period, bucket)
    return tiles.select("tile", BUCKET_COLUMN, "explicit_bounds", "figure")


def reliability_dashboard(
    spark: SparkSession,
    store: str,
    period: Period = MORNING_PERIOD,
    bucket: timedelta = HOUR,
) -> DataFrame:
    """Compute labelled failure ratios, request rates and percentiles per service from spans, logs and metrics."""
    tiles = report(spark, store, dashboards.reliability(), period, bucket)
    return tiles.select(
        "tile", "service_name", BUCKET_COLUMN, "explicit_bounds", "figure", "label"
    )
