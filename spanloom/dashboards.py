"""Built-in dashboards. Each is a list of tiles for `reports.report`; those with only `Series` also work with `render`.

Tiles named `hourly_*` take their name from the default bucket size, but use whichever size is requested.
"""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when, zeroifnull

from spanloom.functions.display import NumberFormat
from spanloom.functions.predicates import all_of, equals, is_error_log, is_failed_span
from spanloom.functions.times import ALL_TIME, HOUR, Period
from spanloom.functions.web import (
    CLIENT,
    RESPONSE_TIME_FIELD,
    STATUS_FIELD,
    is_error_status,
)
from spanloom.operators.aggregate import COUNT, Measure, aggregate
from spanloom.operators.charts import BUCKET_COLUMN, time_series
from spanloom.operators.combine import union_by_name
from spanloom.operators.counters import is_valid_metric_point
from spanloom.operators.event_tiles import RatioTile, SearchTile, TableTile
from spanloom.operators.metric_tiles import MetricTile
from spanloom.operators.saved_series import compute_saved
from spanloom.operators.tiles import Series, compute_series
from spanloom.reports import Tile
from spanloom.schemas import CHART_TABLES, EVENT_TABLES, WEB_SERVICE
from spanloom.sources.tables import read_table, read_tables

# The shop's order placement operation, and the backend services that checkout depends on.
ORDER_OPERATION = "oteldemo.CheckoutService/PlaceOrder"
BACKEND_SERVICES = ("payment", "cart", "shipping", "currency")

_INTEGER_FORMAT = NumberFormat()
_DECIMAL_FORMAT = NumberFormat(decimals=3)
_MILLIS_FORMAT = NumberFormat(decimals=2, factor=1e-6, unit="ms")
_SECONDS_FORMAT = NumberFormat(decimals=3, unit="s")
_RATIO_FORMAT = NumberFormat("percent", decimals=1)
_PERCENT_FORMAT = NumberFormat("percent", decimals=1, factor=0.01)


def render(
    spark: SparkSession,
    store: str,
    series: Sequence[Series],
    period: Period = ALL_TIME,
    bucket: timedelta = HOUR,
) -> DataFrame:
    """Compute a dashboard over a period, returning `tile`, `bucket_start`, `group_name` and `figure` columns."""
    return compute_series(
        read_tables(spark, store, {spec.source for spec in series}, period),
        series,
        bucket,
    )


def render_saved(
    spark: SparkSession,
    store: str,
    dashboard: str | None = None,
    tile: str | None = None,
    period: Period = ALL_TIME,
    bucket: timedelta = HOUR,
) -> DataFrame:
    """Compute a store's saved series over a period, optionally filtered by dashboard or tile."""
    filters = {"dashboard_name": dashboard, "tile_name": tile}
    predicate = all_of(
        *[
            equals(column, value)
            for column, value in filters.items()
            if value is not None
        ]
    )
    definitions = read_table(spark, store, "saved_series").where(predicate)
    return compute_saved(
        definitions, read_tables(spark, store, CHART_TABLES, period), bucket
    )


def render_all_services(
    spark: SparkSession, store: str, period: Period = ALL_TIME, bucket: timedelta = HOUR
) -> DataFrame:
    """Return `service_name`, `tile`, `bucket_start` and `figure` for every service with spans or logs.

    Each service gets its request, failed span and error log totals (0 if none), and its mean latency per bucket.
    """
    spans, logs = (
        read_table(spark, store, name, period).where("service_name IS NOT NULL")
        for name in EVENT_TABLES
    )
    by = ["service_name"]
    span_measures = {
        "requests": COUNT,
        "failed_spans": Measure("count", where=is_failed_span()),
    }
    span_stats = time_series(
        spans, bucket, by, **span_measures, hourly_latency=Measure("avg", "duration_ns")
    )
    log_stats = aggregate(
        logs, by, logs=COUNT, error_logs=Measure("count", where=is_error_log())
    )
    tiles = (
        union_by_name([span_stats, log_stats])
        .drop("logs")
        .unpivot([*by, BUCKET_COLUMN], None, "tile", "figure")
    )
    is_total = col("tile") != "hourly_latency"
    bucket_key = when(~is_total, col(BUCKET_COLUMN)).alias(BUCKET_COLUMN)
    grouped = tiles.where(is_total | isnotnull(BUCKET_COLUMN)).groupBy(
        *by, "tile", bucket_key
    )
    return grouped.agg(F.sum(zeroifnull("figure")).alias("figure"))


def _metric(metric_name: str, agg_fn: str = "avg") -> Measure:
    return Measure(agg_fn, "metric_value", where=is_valid_metric_point(metric_name))


def checkout() -> list[Series]:
    """Return tiles for order volume, latency and errors, backend services and infrastructure usage."""
    is_checkout = equals("service_name", "checkout")
    is_backend = equals("service_name", *BACKEND_SERVICES)
    is_order = is_checkout & equals("span_name", ORDER_OPERATION)
    errors = Measure("count", where=is_checkout & is_error_log())
    p50, p95, p99 = (
        Measure("quantile", "duration_ns", quantile, is_order)
        for quantile in (0.5, 0.95, 0.99)
    )
    return [
        Series(
            "orders",
            "spans",
            Measure("count", where=is_order),
            shown_as=_INTEGER_FORMAT,
        ),
        Series(
            "order_avg",
            "spans",
            Measure("avg", "duration_ns", where=is_order),
            shown_as=_MILLIS_FORMAT,
        ),
        Series("order_p95", "spans", p95, shown_as=_MILLIS_FORMAT),
        Series("errors", "log_records", errors, shown_as=_INTEGER_FORMAT),
        Series.timed("hourly_p50", "spans", p50),
        Series.timed("hourly_p95", "spans", p95),
        Series.timed("hourly_p99", "spans", p99),
        Series.timed(
            "throughput", "spans", Measure("count", where=is_checkout), "span_name"
        ),
        Series.timed(
            "downstream_avg",
            "spans",
            Measure("avg", "duration_ns", where=is_checkout),
            "span_name",
        ),
        Series.timed("hourly_errors", "log_records", errors, "service_name"),
        Series.timed(
            "backend_avg",
            "spans",
            Measure("avg", "duration_ns", where=is_backend),
            "service_name",
        ),
        Series.timed(
            "backend_errors",
            "log_records",
            Measure("count", where=is_backend & is_error_log()),
            "service_name",
        ),
        Series.timed(
            "container_cpu", "metrics_gauge", _metric("container.cpu.utilization")
        ),
        Series.timed("cache_memory", "metrics_gauge", _metric("redis.memory.used")),
    ]


def web_access(service: str = WEB_SERVICE) -> list[Series]:
    """Return tiles for a web server's requests, errors, response time, clients and status codes."""
    is_web = equals("service_name", service)
    requests = Measure("count", where=is_web)
    errors = Measure("count", where=is_web & is_error_status())
    response_time = Measure("avg", RESPONSE_TIME_FIELD, where=is_web)
    return [
        Series("requests", "log_records", requests, shown_as=_INTEGER_FORMAT),
        Series("errors", "log_records", errors, shown_as=_INTEGER_FORMAT),
        Series("avg_response", "log_records", response_time, shown_as=_SECONDS_FORMAT),
        Series(
            "unique_clients",
            "log_records",
            Measure("count_distinct", CLIENT, where=is_web),
            shown_as=_INTEGER_FORMAT,
        ),
        Series.timed("hourly_requests", "log_records", requests),
        Series.timed("hourly_errors", "log_records", errors),
        Series.timed("hourly_status", "log_records", requests, STATUS_FIELD),
        Series.timed("hourly_avg_response", "log_records", response_time),
        Series("status_breakdown", "log_records", requests, STATUS_FIELD),
    ]


def system_metrics() -> list[Series]:
    """Return tiles for the CPU, memory and network usage of hosts and containers."""
    system_cpu = _metric("system.cpu.utilization")
    system_memory = _metric("system.memory.utilization")
    container_cpu = _metric("container.cpu.utilization")
    return [
        Series("system_cpu", "metrics_gauge", system_cpu, shown_as=_RATIO_FORMAT),
        Series("system_memory", "metrics_gauge", system_memory, shown_as=_RATIO_FORMAT),
        Series("container_cpu", "metrics_gauge", container_cpu, shown_as=_RATIO_FORMAT),
        Series(
            "container_memory",
            "metrics_gauge",
            _metric("container.memory.percent"),
            shown_as=_PERCENT_FORMAT,
        ),
        Series.timed("hourly_system_cpu", "metrics_gauge", system_cpu),
        Series.timed("hourly_system_memory", "metrics_gauge", system_memory),
        Series.timed("hourly_container_cpu", "metrics_gauge", container_cpu),
        Series.timed(
            "hourly_network_io", "metrics_sum", _metric("system.network.io", "sum")
        ),
    ]


def service_performance(service: str) -> list[Series]:
    """Return tiles for one service's requests, latency and errors, overall and by operation."""
    is_service = equals("service_name", service)
    requests = Measure("count", where=is_service)
    latency = Measure("avg", "duration_ns", where=is_service)
    return [
        Series("requests", "spans", requests, shown_as=_INTEGER_FORMAT),
        Series("avg_latency", "spans", latency, shown_as=_MILLIS_FORMAT),
        Series(
            "p99_latency",
            "spans",
            Measure("quantile", "duration_ns", 0.99, is_service),
            shown_as=_MILLIS_FORMAT,
        ),
        Series(
            "errors",
            "log_records",
            Measure("count", where=is_service & is_error_log()),
            shown_as=_INTEGER_FORMAT,
        ),
        Series.timed("hourly_latency", "spans", latency, "span_name"),
        Series.timed("hourly_requests", "spans", requests, "span_name"),
        Series("operations", "spans", requests, "span_name"),
    ]


def incident() -> list[Tile]:
    """Return incident triage tiles: the error rate and its trend, the slowest operations, and all error logs."""
    failed_spans = Measure("count", where=is_failed_span())
    latency = Measure("avg", "duration_ns")
    operation_fields = {"service_name": "service_name", "detail": "span_name"}
    log_fields = {
        "service_name": "service_name",
        "detail": "body",
        "severity_text": "severity_text",
    }
    millis_format = NumberFormat(decimals=2, unit="ms")
    return [
        Series("requests", "spans", COUNT, shown_as=_INTEGER_FORMAT),
        RatioTile("error_rate", "spans", failed_spans, COUNT, shown_as=_RATIO_FORMAT),
        RatioTile(
            "error_trend",
            "spans",
            failed_spans,
            COUNT,
            ["service_name"],
            over_time=True,
            shown_as=_RATIO_FORMAT,
        ),
        TableTile(
            "slowest",
            "spans",
            latency,
            operation_fields,
            scale=Decimal("0.000001"),
            shown_as=millis_format,
        ),
        SearchTile("error_logs", "log_records", log_fields, is_error_log()),
    ]


def runtime_metrics() -> list[Tile]:
    """Return cumulative metric tiles: network throughput, failed requests, RPC latency, GC pauses and query times."""
    throughput_format = NumberFormat("byte", decimals=1, unit="per second")
    is_failed = equals("point_attributes.outcome", "failed")
    return [
        MetricTile(
            "network_rate",
            "sum",
            "system.network.io",
            "rate",
            shown_as=throughput_format,
        ),
        MetricTile(
            "failed_share",
            "sum",
            "app.requests",
            "share",
            part=is_failed,
            shown_as=_RATIO_FORMAT,
        ),
        MetricTile(
            "rpc_p95",
            "histogram",
            "rpc.server.duration",
            "quantile",
            0.95,
            shown_as=_DECIMAL_FORMAT,
        ),
        MetricTile(
            "gc_mean", "summary", "runtime.gc.pause", "mean", shown_as=_DECIMAL_FORMAT
        ),
        MetricTile(
            "query_mean",
            "exponential histogram",
            "db.query.duration",
            "mean",
            shown_as=_DECIMAL_FORMAT,
        ),
    ]


def reliability() -> list[Tile]:
    """Return per-service tiles for error rates, traffic and latency, computed from spans, logs and metrics."""
    by = ["service_name"]
    failed_spans = Measure("count", where=is_failed_span())
    error_logs = Measure("count", where=is_error_log())
    return [
        RatioTile(
            "failed_spans",
            "spans",
            failed_spans,
            COUNT,
            by,
            over_time=True,
            shown_as=_RATIO_FORMAT,
        ),
        RatioTile(
            "error_logs",
            "log_records",
            error_logs,
            COUNT,
            by,
            over_time=True,
            shown_as=_RATIO_FORMAT,
        ),
        MetricTile(
            "request_rate",
            "sum",
            "app.requests",
            "rate",
            by=by,
            shown_as=_DECIMAL_FORMAT,
        ),
        MetricTile(
            "rpc_p99",
            "histogram",
            "rpc.server.duration",
            "quantile",
            0.99,
            by=by,
            shown_as=_DECIMAL_FORMAT,
        ),
        MetricTile(
            "query_p99",
            "exponential histogram",
            "db.query.duration",
            "quantile",
            0.99,
            by=by,
            shown_as=_DECIMAL_FORMAT,
        ),
    ]
