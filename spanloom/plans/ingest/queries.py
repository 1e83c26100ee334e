"""Ingestion queries that transform raw input into table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, inline_outer, size

from spanloom.functions.attributes import labels
from spanloom.jobs.export import export_signals
from spanloom.jobs.merge import upsert_spans_by_day, merged_span_table
from spanloom.jobs.migrate import migrate
from spanloom.jobs.quarantine import split_lines
from spanloom.operators.combine import union_with_source_label
from spanloom.operators.dedup import SPAN_KEY, deduplicate_records
from spanloom.session import new_scratch_path
from spanloom.sources import otlp
from spanloom.sources.access_log import (
    build_log_payloads,
    parse_access_lines,
    to_compact_logs,
)
from spanloom.sources.lines import to_payloads, write_payload_files
from spanloom.sources.tables import read_table

_POINT_COLUMNS = ("line_id", "metric_name", "service_name", "ts_ns", "labels")


def _read_payloads(spark: SparkSession, store: str) -> DataFrame:
    return to_payloads(read_table(spark, store, "otlp_lines"))


def _read_metric_records(spark: SparkSession, store: str) -> DataFrame:
    return otlp.metric_records(_read_payloads(spark, store))


def _read_access_logs(spark: SparkSession, store: str) -> DataFrame:
    return to_compact_logs(parse_access_lines(read_table(spark, store, "access_lines")))


def flatten_spans(spark: SparkSession, store: str) -> DataFrame:
    """Flatten raw trace payloads to one row per span."""
    return otlp.span_rows(_read_payloads(spark, store)).selectExpr(
        "line_id",
        *SPAN_KEY,
        "parent_span_id",
        "span_name",
        "ts",
        "ts_ns",
        "duration_ns",
        "span_kind",
        "status_code",
        "status_message",
        "service_name",
        "scope_name",
        "size(span_attributes) AS attribute_count",
        "size(span_events) AS event_count",
    )


def flatten_logs(spark: SparkSession, store: str) -> DataFrame:
    """Flatten raw log payloads to one row per log record."""
    return otlp.log_rows(_read_payloads(spark, store)).selectExpr(
        "line_id",
        "ts",
        "ts_second",
        "ts_ns",
        *SPAN_KEY,
        "severity_text",
        "severity_number",
        "body_text",
        "service_name",
        "scope_name",
        "size(log_attributes) AS attribute_count",
    )


def flatten_number_points(spark: SparkSession, store: str) -> DataFrame:
    """Flatten raw metric payloads to one row per gauge or sum point."""
    points = otlp.number_rows(_read_metric_records(spark, store))
    return points.select(
        *_POINT_COLUMNS,
        "metric_type",
        "metric_unit",
        "metric_value",
        "temporality",
        "is_monotonic",
    )


def flatten_histograms(spark: SparkSession, store: str) -> DataFrame:
    """Flatten raw metric payloads to one row per explicit-bucket histogram point."""
    points = otlp.histogram_rows(_read_metric_records(spark, store))
    return points.select(
        *_POINT_COLUMNS,
        "temporality",
        "obs_count",
        "obs_sum",
        "explicit_bounds",
        "bucket_counts",
    )


def flatten_summaries(spark: SparkSession, store: str) -> DataFrame:
    """Flatten raw metric payloads to one row per summary point and quantile; points without quantiles keep one row."""
    points = otlp.summary_rows(_read_metric_records(spark, store))
    return points.select(
        *_POINT_COLUMNS, "obs_count", "obs_sum", inline_outer("quantiles")
    )


def flatten_exp_histograms(spark: SparkSession, store: str) -> DataFrame:
    """One row per exponential histogram point in the raw metric payloads."""
    bucket_columns = (
        "positive_offset",
        "positive_counts",
        "negative_offset",
        "negative_counts",
    )
    points = otlp.exp_histogram_rows(_read_metric_records(spark, store))
    return points.select(
        *_POINT_COLUMNS,
        "temporality",
        "obs_count",
        "obs_sum",
        "exp_scale",
        "zero_count",
        *bucket_columns,
    )


def decode_span_attributes(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per raw span attribute, with its typed value and its stored string representation."""
    value_columns = ("value_kind", "scalar_text", "number_value", "stored_text")
    return otlp.span_attribute_rows(_read_payloads(spark, store)).select(
        "line_id", "span_id", "attr_key", *value_columns
    )


def access_lines_to_logs(spark: SparkSession, store: str) -> DataFrame:
    """Convert each valid access log line to a log record with a compact body."""
    columns = (
        "line_id",
        "ts",
        "ts_ns",
        "service_name",
        "severity_text",
        "severity_number",
        "body",
    )
    return _read_access_logs(spark, store).select(
        *columns, labels("log_attributes").alias("labels")
    )


def access_lines_to_payloads(spark: SparkSession, store: str) -> DataFrame:
    """Export the access log as ingestible files of time-ordered log payloads, and return the payloads."""
    payloads = build_log_payloads(_read_access_logs(spark, store))
    write_payload_files({"logs": payloads}, new_scratch_path(spark, "access-payloads"))
    return payloads


def export_recording(spark: SparkSession, store: str) -> DataFrame:
    """Export all stored signals as ingestible files of time-ordered payloads, and return the payloads."""
    return export_signals(spark, store, new_scratch_path(spark, "recording"))


def quarantine_bad_lines(spark: SparkSession, store: str) -> DataFrame:
    """Quarantine raw lines that cannot be replayed, and return them with the rejection reason."""
    line_tables = (
        read_table(spark, store, name) for name in ("otlp_lines", "access_lines")
    )
    _, quarantined = split_lines(*line_tables, new_scratch_path(spark, "quarantine"))
    return quarantined.select("source_table", "line_id", "file_name", "reason")


def migrate_legacy_stream(spark: SparkSession, store: str) -> DataFrame:
    """Migrate the legacy combined table to separate span and log tables, and return the rows written."""
    migrated_tables = migrate(
        read_table(spark, store, "legacy_stream"), new_scratch_path(spark, "migrated")
    )
    attributes = coalesce("span_attributes", "log_attributes")
    return union_with_source_label(
        {name: migrated_tables[name] for name in ("spans", "log_records")},
        "target_table",
    ).select(
        "target_table",
        "ts",
        "service_name",
        "span_name",
        "duration_ns",
        "severity_text",
        "body",
        size(attributes).alias("attribute_count"),
        attributes["http.status_code"].alias("http_status"),
    )


def merge_reloaded_spans(spark: SparkSession, store: str) -> DataFrame:
    """Upsert spans into a new table by arrival day, keeping the latest version of each span."""
    table = merged_span_table(spark, new_scratch_path(spark, "merged-spans"))
    upsert_spans_by_day(table, read_table(spark, store, "spans"))
    latest_version_columns = (
        "received_at",
        "ts_ns",
        "duration_ns",
        "span_name",
        "status_code",
    )
    return table.read().select(*SPAN_KEY, *latest_version_columns, "first_received")


def deduplicate_logs(spark: SparkSession, store: str) -> DataFrame:
    """Deduplicate log records, returning each with its occurrence count and first arrival time."""
    logs = deduplicate_records(read_table(spark, store, "log_records"))
    return logs.select(
        "ts_ns",
        "service_name",
        *SPAN_KEY,
        "severity_text",
        "body",
        "copies",
        "first_received",
    )
