"""Queries that correlate spans and logs."""

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.predicates import is_error_log, is_failed_span, phrase
from spanloom.jobs.sessions import build_sessions
from spanloom.operators.correlate import join_logs_to_spans, filter_spans_by_trace_logs
from spanloom.operators.dedup import SPAN_KEY
from spanloom.operators.service_graph import (
    build_call_graph,
    get_call_edges,
    compute_transitive_dependencies,
)
from spanloom.operators.span_trees import find_failure_origins, compute_span_depths
from spanloom.operators.traces import (
    OPERATION_KEY,
    self_time_by_operation,
    summarize_traces,
)
from spanloom.session import new_scratch_path
from spanloom.sources.tables import read_signal, read_table


def logs_with_spans(spark: SparkSession, store: str) -> DataFrame:
    """Join each log to the span that emitted it and compute its offset from the span's start time."""
    logs = join_logs_to_spans(
        read_table(spark, store, "log_records"), read_table(spark, store, "spans")
    )
    span_columns = (
        "span_name",
        "status_code",
        "duration_ns",
        "ts_ns - span_ts_ns AS offset_ns",
    )
    return logs.selectExpr(
        "ts_ns", "service_name", "severity_text", *SPAN_KEY, *span_columns
    )


def spans_of_error_traces(spark: SparkSession, store: str) -> DataFrame:
    """Return all spans of traces that have a "connection refused" error log."""
    is_connection_refused = is_error_log() & phrase("body", "connection refused")
    spans = filter_spans_by_trace_logs(
        read_table(spark, store, "spans"),
        read_table(spark, store, "log_records"),
        is_connection_refused,
    )
    return spans.select(
        *SPAN_KEY, "parent_span_id", "ts", *OPERATION_KEY, "duration_ns", "status_code"
    )


def silent_failures(spark: SparkSession, store: str) -> DataFrame:
    """Return failed spans whose trace has no error log. Charts based on error logs miss these failures."""
    failed_spans = read_table(spark, store, "spans").where(is_failed_span())
    unlogged_failures = filter_spans_by_trace_logs(
        failed_spans,
        read_table(spark, store, "log_records"),
        is_error_log(),
        present=False,
    )
    return unlogged_failures.select(*SPAN_KEY, "ts", *OPERATION_KEY, "status_message")


def service_call_graph(spark: SparkSession, store: str) -> DataFrame:
    """Return the service call graph, with call count, error count and latency per caller-callee pair."""
    return build_call_graph(read_table(spark, store, "spans"))


def service_dependency_reach(spark: SparkSession, store: str) -> DataFrame:
    """Return the direct and transitive dependencies of each service."""
    return compute_transitive_dependencies(
        get_call_edges(read_table(spark, store, "spans"))
    )


def trace_summaries(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per trace with its root span, duration, errors and gaps."""
    return summarize_traces(read_table(spark, store, "spans"))


def operation_self_time(spark: SparkSession, store: str) -> DataFrame:
    """Split each operation's latency into self time and time spent waiting on other spans."""
    return self_time_by_operation(read_table(spark, store, "spans"))


def span_tree_depths(spark: SparkSession, store: str) -> DataFrame:
    """Return each span's depth in its trace and the root of its span tree."""
    return compute_span_depths(read_table(spark, store, "spans"))


def error_origins(spark: SparkSession, store: str) -> DataFrame:
    """Return the origin of each failure and how far it propagated up the call chain."""
    return find_failure_origins(read_table(spark, store, "spans"))


def user_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Write user sessions with their traces, failures and error logs, then read them back as the session source."""
    session_store = new_scratch_path(spark, "session-store")
    build_sessions(spark, store, session_store)
    return read_signal(spark, session_store, "session").drop("ts")
