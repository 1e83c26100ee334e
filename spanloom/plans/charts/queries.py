"""Queries for individual span and log charts and tables."""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from spanloom.dashboards import BACKEND_SERVICES
from spanloom.functions.numbers import is_plain_decimal, truncating_divide
from spanloom.functions.predicates import equals, is_error_log, is_failed_span
from spanloom.functions.times import HOUR, Period, utc_date
from spanloom.operators import charts
from spanloom.operators.aggregate import COUNT, Measure, aggregate
from spanloom.operators.combine import full_outer_join_on_keys
from spanloom.operators.correlate import align_signals
from spanloom.operators.counters import is_valid_metric_point
from spanloom.operators.long_decimals import sum_decimal_strings
from spanloom.operators.traces import OPERATION_KEY
from spanloom.plans.columns import rename_bucket_to_hour
from spanloom.sources.tables import read_table

MEAN_LATENCY = Measure("avg", "duration_ns")

# Matches incoming requests that are either writes or slow.
WRITE_OR_SLOW_PREDICATE = """
    span_kind IN ('SPAN_KIND_SERVER', 'SPAN_KIND_CONSUMER')
    AND (span_attributes['http.method'] <> 'GET' OR duration_ns BETWEEN 50000000 AND 5000000000)"""


def _percentile_measures(*percentiles: int, exact: bool = True) -> dict[str, Measure]:
    return {
        f"p{percentile}_ns": Measure(
            "quantile", "duration_ns", percentile / 100, exact=exact
        )
        for percentile in percentiles
    }


def _log_count_measures() -> dict[str, Measure]:
    return {"log_count": COUNT, "error_logs": Measure("count", where=is_error_log())}


def service_health_kpis(spark: SparkSession, store: str) -> DataFrame:
    """Compute request count, mean latency, p99 latency and error log count across all services."""
    span_kpis = charts.kpi(
        read_table(spark, store, "spans"),
        requests=COUNT,
        avg_ns=MEAN_LATENCY,
        **_percentile_measures(99),
    )
    log_kpis = charts.kpi(
        read_table(spark, store, "log_records"),
        error_logs=Measure("count", where=is_error_log()),
    )
    return full_outer_join_on_keys([span_kpis, log_kpis], [])


def order_amount_p95(spark: SparkSession, store: str) -> DataFrame:
    """Compute the p95 of order amounts stored as strings, with counts of parsed and skipped values."""
    amount_field = "span_attributes.app.order.amount"
    return charts.kpi(
        read_table(spark, store, "spans").where(equals("service_name", "checkout")),
        usable=Measure("count", where=is_plain_decimal(amount_field)),
        skipped=Measure("count", where=~is_plain_decimal(amount_field)),
        p95_amount=Measure("quantile", amount_field, 0.95),
    )


def sql_filtered_series(
    spark: SparkSession, store: str, where: str = WRITE_OR_SLOW_PREDICATE
) -> DataFrame:
    """Compute hourly span count and maximum duration per service, filtered by a Spark SQL predicate."""
    measures = {
        "span_count": Measure("count", where=where),
        "max_ns": Measure("max", "duration_ns", where=where),
    }
    series = charts.time_series(
        read_table(spark, store, "spans"), HOUR, ["service_name"], **measures
    )
    return rename_bucket_to_hour(series).select("hour_start", "service_name", *measures)


def frontend_latency_profile(spark: SparkSession, store: str) -> DataFrame:
    """Compute hourly mean, p50, p90 and p99 latency for the frontend service."""
    spans = read_table(spark, store, "spans").where(equals("service_name", "frontend"))
    return rename_bucket_to_hour(
        charts.time_series(
            spans, HOUR, avg_ns=MEAN_LATENCY, **_percentile_measures(50, 90, 99)
        )
    )


def service_latency_comparison(spark: SparkSession, store: str) -> DataFrame:
    """Compute hourly mean latency for the payment, cart and shipping services, one column per service."""
    measures = {
        f"{service}_ns": Measure(
            "avg", "duration_ns", where=equals("service_name", service)
        )
        for service in ("payment", "cart", "shipping")
    }
    return rename_bucket_to_hour(
        charts.time_series(read_table(spark, store, "spans"), HOUR, **measures)
    )


def approx_latency_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Compute approximate daily latency percentiles per service in a single pass."""
    group_keys = {"service_name": "service_name", "event_date": utc_date()}
    return aggregate(
        read_table(spark, store, "spans"),
        group_keys,
        span_count=COUNT,
        **_percentile_measures(50, 95, 99, exact=False),
    )


def operation_measures(spark: SparkSession, store: str) -> DataFrame:
    """Return a sorted table of operations with every supported chart aggregate."""
    return charts.breakdown(
        read_table(spark, store, "spans"),
        OPERATION_KEY,
        span_count=COUNT,
        traces=Measure("count_distinct", "trace_id"),
        total_ns=Measure("sum", "duration_ns"),
        avg_ns=MEAN_LATENCY,
        min_ns=Measure("min", "duration_ns"),
        max_ns=Measure("max", "duration_ns"),
        **_percentile_measures(90),
        last_ns=Measure("last_value", "duration_ns"),
        any_trace_id=Measure("any", "trace_id"),
    )


def slowest_operations(spark: SparkSession, store: str) -> DataFrame:
    """Return the top 20 operations by p95 latency."""
    spans = read_table(spark, store, "spans")
    slowest = charts.top(
        spans,
        OPERATION_KEY,
        20,
        **_percentile_measures(95),
        span_count=COUNT,
        avg_ns=MEAN_LATENCY,
    )
    return slowest.select(*OPERATION_KEY, "span_count", "avg_ns", "p95_ns", "place")


def top_services_series(spark: SparkSession, store: str) -> DataFrame:
    """Compute hourly span counts for the top five services by span count."""
    spans = read_table(spark, store, "spans").where(col("service_name").isNotNull())
    series = charts.top_k_time_series(
        spans, HOUR, ["service_name"], 5, span_count=COUNT
    )
    return rename_bucket_to_hour(series).select(
        "service_name", "hour_start", "span_count", "place"
    )


def stacked_chart_table(spark: SparkSession, store: str) -> DataFrame:
    """Pivot two days of hourly error log counts by backend service for a stacked chart, filling in missing hours."""
    period = Period(datetime(2025, 6, 3, tzinfo=UTC), datetime(2025, 6, 5, tzinfo=UTC))
    logs = read_table(spark, store, "log_records", period)
    error_count = Measure("count", where=is_error_log())
    return rename_bucket_to_hour(
        charts.build_stacked_chart_table(
            logs,
            error_count,
            "service_name",
            BACKEND_SERVICES,
            period,
            HOUR,
            "other_services",
        )
    )


def error_monitor(spark: SparkSession, store: str) -> DataFrame:
    """Compute span and log error counts and error rates per service and hour."""
    span_measures = {
        "span_count": COUNT,
        "failed_spans": Measure("count", where=is_failed_span()),
    }
    spans = read_table(spark, store, "spans")
    logs = read_table(spark, store, "log_records")
    rate_columns = {
        "span_error_rate": try_divide("failed_spans", "span_count"),
        "log_error_rate": try_divide("error_logs", "log_count"),
    }
    return rename_bucket_to_hour(
        align_signals([(spans, span_measures), (logs, _log_count_measures())], HOUR)
    ).withColumns(rate_columns)


def error_rate_breaches(spark: SparkSession, store: str) -> DataFrame:
    """Return the hours in which a service's span error rate exceeded 10%, to backtest an alert threshold."""
    failed_count = Measure("count", where=is_failed_span())
    group_keys = charts.with_bucket(["service_name"], HOUR)
    error_rates = charts.ratio(
        read_table(spark, store, "spans"), failed_count, COUNT, group_keys
    )
    breaches = charts.filter_threshold_breaches(error_rates, "ratio", ">", 0.1)
    return breaches.toDF(
        "service_name", "hour_start", "failed_spans", "span_count", "error_rate"
    )


def aligned_signals(spark: SparkSession, store: str) -> DataFrame:
    """Join span, log and CPU utilization series on service and hour."""
    avg_cpu = Measure(
        "avg", "metric_value", where=is_valid_metric_point("container.cpu.utilization")
    )
    signals = [
        (
            read_table(spark, store, "spans"),
            {"span_count": COUNT, "avg_duration_ns": MEAN_LATENCY},
        ),
        (read_table(spark, store, "log_records"), _log_count_measures()),
        (read_table(spark, store, "metrics_gauge"), {"avg_cpu": avg_cpu}),
    ]
    return rename_bucket_to_hour(align_signals(signals, HOUR))
