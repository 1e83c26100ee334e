"""Data discovery and profiling queries for a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.numbers import nanos_to_millis
from spanloom.functions.predicates import equals
from spanloom.operators import discovery
from spanloom.operators.aggregate import COUNT, Measure
from spanloom.operators.charts import breakdown, kpi
from spanloom.operators.web_traffic import web_logs
from spanloom.schemas import CHART_TABLES, EVENT_TABLES, METRIC_TABLES
from spanloom.sources.tables import read_table, read_tables


def discovery_catalog(spark: SparkSession, store: str) -> DataFrame:
    """List the services, attribute keys and metrics available for building a dashboard."""
    return discovery.build_catalog(
        read_tables(spark, store, CHART_TABLES), max_keys=100
    )


def verify_load(spark: SparkSession, store: str) -> DataFrame:
    """Summarize the rows, services and time range of each signal table and the web logs, to validate a load."""
    tables = read_tables(spark, store)
    return discovery.build_table_inventory(
        {**tables, "web_logs": web_logs(tables["log_records"])}
    )


def service_operations(spark: SparkSession, store: str) -> DataFrame:
    """List the checkout service's operations by descending span count."""
    spans = read_table(spark, store, "spans").where(equals("service_name", "checkout"))
    return breakdown(spans, ["span_name"], span_count=COUNT)


def span_overview(spark: SparkSession, store: str) -> DataFrame:
    """Compute the span table's row count, distinct service and span name counts, and time range."""
    return kpi(
        read_table(spark, store, "spans"),
        total_spans=COUNT,
        services=Measure("count_distinct", "service_name"),
        span_names=Measure("count_distinct", "span_name"),
        earliest=Measure("min", "ts"),
        latest=Measure("max", "ts"),
    )


def service_latency(spark: SparkSession, store: str) -> DataFrame:
    """Compute span count and mean and exact p95 latency in milliseconds per service, by descending span count."""
    service_stats = breakdown(
        read_table(spark, store, "spans"),
        ["service_name"],
        span_count=COUNT,
        avg_latency_ms=Measure("avg", "duration_ns"),
        p95_latency_ms=Measure("quantile", "duration_ns", 0.95),
    )
    return service_stats.withColumns(
        {name: nanos_to_millis(name) for name in ("avg_latency_ms", "p95_latency_ms")}
    )


def severity_distribution(spark: SparkSession, store: str) -> DataFrame:
    """Count logs per `severity_text` value, without normalizing spelling."""
    return breakdown(
        read_table(spark, store, "log_records"), ["severity_text"], log_count=COUNT
    )


def metric_catalog(spark: SparkSession, store: str) -> DataFrame:
    """List the metrics of all five types with their point count, series count and time range."""
    return discovery.build_metric_inventory(
        read_tables(spark, store, METRIC_TABLES.values())
    )


def gauge_value_ranges(spark: SparkSession, store: str) -> DataFrame:
    """Compute sample count, min, mean and max per gauge, to help choose a chart axis and number format."""
    measures = {
        f"{fn}_val": Measure(fn, "metric_value") for fn in ("min", "avg", "max")
    }
    gauge_stats = breakdown(
        read_table(spark, store, "metrics_gauge"),
        ["metric_name"],
        samples=COUNT,
        **measures,
    )
    return gauge_stats.withColumn("avg_val", F.round("avg_val", 4))


def attribute_top_values(spark: SparkSession, store: str) -> DataFrame:
    """Return the 10 most frequent values of each span and log attribute, to help choose filters and grouping keys."""
    top_values = discovery.top_attribute_values(
        read_tables(spark, store, EVENT_TABLES), 10
    )
    return top_values.select(
        "source_table", "attr_key", "place", "attr_value", "row_count"
    )


def attribute_coverage(spark: SparkSession, store: str) -> DataFrame:
    """Profile each attribute per service: coverage, cardinality and whether it is numeric."""
    return discovery.profile_attributes(read_tables(spark, store, EVENT_TABLES))


def span_field_coverage(spark: SparkSession, store: str) -> DataFrame:
    """Compute per-service coverage of the span fields that request charts need; missing fields report 0."""
    fields = [
        "span_attributes.http.route",
        "span_attributes.http.status_code",
        "span_attributes.app.order.amount",
        "resource_attributes.service.version",
    ]
    return discovery.profile_fields(
        read_table(spark, store, "spans"), fields, ["service_name"]
    )


def approx_attribute_cardinality(spark: SparkSession, store: str) -> DataFrame:
    """Estimate each attribute's cardinality, to identify keys that are unsuitable for grouping."""
    return discovery.attribute_cardinality(read_tables(spark, store, CHART_TABLES))
