"""Search queries that return raw rows."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.fields import resolve_fields
from spanloom.functions.predicates import (
    all_of,
    any_of,
    compare,
    equals,
    is_error_log,
    negate,
    phrase,
    wildcard,
)
from spanloom.functions.times import Period
from spanloom.operators.counters import is_valid_metric_point
from spanloom.operators.dedup import SPAN_KEY
from spanloom.operators.search import (
    distinct_values,
    get_latest_records,
    search,
    span_events,
)
from spanloom.sources.tables import read_table


def recent_error_logs(spark: SparkSession, store: str) -> DataFrame:
    """Return the 200 most recent error logs for display in a log viewer."""
    fields = ["ts", "service_name", "severity_text", "body"]
    return get_latest_records(
        read_table(spark, store, "log_records"), fields, 200, is_error_log()
    )


def search_log_phrase(spark: SparkSession, store: str) -> DataFrame:
    """Search a fixed period of logs for "connection refused", excluding debug logs and canary deployments."""
    period = Period(
        datetime(2025, 6, 3, 6, tzinfo=UTC), datetime(2025, 6, 4, 18, tzinfo=UTC)
    )
    predicate = all_of(
        phrase("body", "connection refused"),
        negate(equals("severity_text", "DEBUG")),
        negate(equals("resource_attributes.deployment.environment", "canary")),
    )
    fields = [
        "ts",
        "service_name",
        "severity_text",
        "trace_id",
        "body",
        "log_attributes.exception.message",
    ]
    return search(read_table(spark, store, "log_records", period), fields, predicate)


def search_slow_spans(spark: SparkSession, store: str) -> DataFrame:
    """Return `frontend-*` spans longer than 1 ms that have an HTTP error status or are not GET requests."""
    method_field = "span_attributes.http.method"
    status_field = "span_attributes.http.status_code"
    predicate = all_of(
        wildcard("service_name", "frontend-*"),
        compare("duration_ns", ">", 1_000_000),
        any_of(compare(status_field, ">=", 400), negate(equals(method_field, "GET"))),
    )
    fields = resolve_fields(
        [*SPAN_KEY, "ts", "service_name", "span_name", "duration_ns"]
    ) | {
        "http_method": method_field,
        "http_status": status_field,
        "service_version": "resource_attributes.service.version",
    }
    return search(read_table(spark, store, "spans"), fields, predicate)


def span_event_rows(spark: SparkSession, store: str) -> DataFrame:
    """Explode span events, such as exceptions and retries, to one row per event."""
    exception_fields = [
        "event_attributes.exception.type",
        "event_attributes.exception.message",
    ]
    fields = [
        *SPAN_KEY,
        "service_name",
        "span_name",
        "event_no",
        "event_ts",
        "event_name",
        *exception_fields,
    ]
    return search(span_events(read_table(spark, store, "spans")), fields)


def raw_gauge_points(spark: SparkSession, store: str) -> DataFrame:
    """Return one day of unaggregated container memory gauge points."""
    points = read_table(spark, store, "metrics_gauge", Period.of_day(date(2025, 6, 4)))
    fields = ["ts", "service_name", "resource_attributes.host.name", "metric_value"]
    return search(points, fields, is_valid_metric_point("container.memory.percent"))


def service_deployments(spark: SparkSession, store: str) -> DataFrame:
    """Return the distinct service, version and environment combinations in spans, to populate a filter dropdown."""
    fields = [
        "service_name",
        "resource_attributes.service.version",
        "resource_attributes.deployment.environment",
    ]
    return distinct_values(read_table(spark, store, "spans"), fields)
