"""Streaming queries that process all available input and then return the result.

Rerunning a query with the same `output` directory resumes from its checkpoint. By default it starts from scratch.
Only `live_threshold_alerts` signals end of input, so it fails if resumed with new spans.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from spanloom.functions.fields import resolve_fields
from spanloom.functions.predicates import equals, is_error_log, is_failed_span, wildcard
from spanloom.functions.times import HOUR, MINUTE, SECOND
from spanloom.functions.web import (
    CLIENT,
    RESPONSE_TIME_FIELD,
    STATUS_FIELD,
    is_error_status,
)
from spanloom.operators import ingest_stats
from spanloom.operators.aggregate import COUNT, Measure
from spanloom.operators.charts import BUCKET_COLUMN, time_series
from spanloom.operators.combine import union_with_source_label
from spanloom.operators.dedup import SPAN_KEY
from spanloom.operators.metric_series import with_labels
from spanloom.operators.search import search
from spanloom.plans.columns import rename_bucket_to_hour
from spanloom.schemas import WEB_SERVICE
from spanloom.session import new_scratch_path
from spanloom.sources.access_log import parse_access_lines
from spanloom.sources.files import read_parquet_like
from spanloom.sources.lines import ACCESS_SIGNAL, signal_from_file_name
from spanloom.sources.tables import read_table, read_tables, stream_table
from spanloom.streaming.alerts import ErrorRateAlerts
from spanloom.streaming.charts import LiveChart
from spanloom.streaming.correlation import ErrorPairs
from spanloom.streaming.counters import CounterIncreases
from spanloom.streaming.filters import MATCHES_TABLE, store_deduplicated_spans, tail
from spanloom.streaming.ingest import store_access_log, store_payloads
from spanloom.streaming.running import bounded_batch_options


def _stream_unordered(spark: SparkSession, store: str, table_name: str) -> DataFrame:
    return stream_table(spark, store, table_name, **bounded_batch_options(spark))


def _read_chart_result(chart: LiveChart) -> DataFrame:
    chart.follow().awaitTermination()
    return chart.read()


def stream_payloads_to_tables(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Stream payload lines into the signal tables, and count the rows written per table and hour."""
    output = output or new_scratch_path(spark, "streamed-store")
    store_payloads(
        _stream_unordered(spark, store, "otlp_lines"), output, "lines"
    ).awaitTermination()
    written_rows = union_with_source_label(read_tables(spark, output), "target_table")
    return rename_bucket_to_hour(
        time_series(
            written_rows,
            HOUR,
            ["target_table"],
            row_count=COUNT,
            last_ns=Measure("max", "ts_ns"),
        )
    )


def tail_access_log(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Stream the access log from the beginning, write each line as a log record, and return the records."""
    output = output or new_scratch_path(spark, "tailed-store")
    store_access_log(
        _stream_unordered(spark, store, "access_lines"), output
    ).awaitTermination()
    fields = resolve_fields(
        [
            "ts",
            "service_name",
            "body",
            "severity_text",
            "log_attributes.time_local",
            STATUS_FIELD,
            CLIENT,
        ]
    )
    derived_fields = {
        "log_source": "log_attributes.source",
        "attribute_count": size("log_attributes"),
    }
    return search(read_table(spark, output, "log_records"), fields | derived_fields)


def live_tail_errors(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Filter the log stream for error logs and web requests with a 5xx status."""
    logs = _stream_unordered(spark, store, "log_records")
    output = output or new_scratch_path(spark, "tail")
    fields = ["ts", "service_name", "severity_text", "body", STATUS_FIELD]
    predicate = is_error_log() | (
        equals("service_name", WEB_SERVICE) & wildcard(STATUS_FIELD, "5*")
    )
    tail(logs, fields, predicate, output).awaitTermination()
    return read_parquet_like(search(logs, fields), f"{output}/{MATCHES_TABLE}")


def live_service_series(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate span count, failures and latency per service and 10-minute window."""
    measures = {
        "span_count": COUNT,
        "failed_spans": Measure("count", where=is_failed_span()),
        "avg_ns": Measure("avg", "duration_ns"),
        "max_ns": Measure("max", "duration_ns"),
    }
    spans = _stream_unordered(spark, store, "spans")
    output_dir = output or new_scratch_path(spark, "service-chart")
    chart = LiveChart(spans, output_dir, 10 * MINUTE, ["service_name"], **measures)
    return _read_chart_result(chart).withColumnRenamed(BUCKET_COLUMN, "window_start")


def live_web_kpis(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute hourly web KPIs directly from the raw access log stream."""
    measures = {
        "requests": COUNT,
        "errors": Measure("count", where=is_error_status()),
        "unique_clients": Measure("count_distinct", CLIENT),
        "avg_response": Measure("avg", RESPONSE_TIME_FIELD),
    }
    requests = parse_access_lines(
        _stream_unordered(spark, store, "access_lines")
    ).where("ts IS NOT NULL")
    chart = LiveChart(
        requests, output or new_scratch_path(spark, "web-chart"), HOUR, **measures
    )
    return rename_bucket_to_hour(_read_chart_result(chart))


def live_ingest_stats(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Compute line count, errors, throughput and running totals per signal and 10-second arrival window."""
    payload_lines = _stream_unordered(spark, store, "otlp_lines").withColumn(
        "signal_name", signal_from_file_name()
    )
    access_lines = _stream_unordered(spark, store, "access_lines").withColumn(
        "signal_name", lit(ACCESS_SIGNAL)
    )
    ingest_events = ingest_stats.prepare_ingest_events(
        payload_lines.unionByName(access_lines)
    )
    bucket = 10 * SECOND
    output_dir = output or new_scratch_path(spark, "ingest-chart")
    chart = LiveChart(
        ingest_events, output_dir, bucket, ["signal_name"], **ingest_stats.MEASURES
    )
    return ingest_stats.with_rate_and_totals(
        _read_chart_result(chart), bucket
    ).withColumnRenamed(BUCKET_COLUMN, "window_start")


def live_counter_deltas(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Convert a stream of cumulative counter points to increases, ignoring stale points."""
    increases = CounterIncreases(
        spark, output or new_scratch_path(spark, "counter-increases")
    )
    increases.follow(stream_table(spark, store, "metrics_sum")).awaitTermination()
    series_key = ("metric_name", "service_name", "resource_labels", "point_labels")
    return with_labels(increases.read()).select(
        *series_key, "ts_ns", "metric_value", "increase"
    )


def live_span_dedup(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the span stream and return the spans written."""
    output = output or new_scratch_path(spark, "deduplicated-store")
    store_deduplicated_spans(
        stream_table(spark, store, "spans"), output
    ).awaitTermination()
    return read_table(spark, output, "spans").select(
        *SPAN_KEY, "ts_ns", "service_name", "span_name", "duration_ns"
    )


def live_threshold_alerts(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per service and hour with an error rate above 10%, excluding late spans and flushing at end of input."""
    alerts = ErrorRateAlerts(
        spark, output or new_scratch_path(spark, "alerts"), ">", 0.1
    )
    alerts.finish(stream_table(spark, store, "spans"))
    return rename_bucket_to_hour(alerts.read())


def live_error_correlation(
    spark: SparkSession, store: str, output: str | None = None
) -> DataFrame:
    """Join streaming error logs to their failed spans in the span stream."""
    error_pairs = ErrorPairs(spark, output or new_scratch_path(spark, "error-pairs"))
    spans, logs = (
        stream_table(spark, store, name) for name in ("spans", "log_records")
    )
    error_pairs.follow(spans, logs).awaitTermination()
    return error_pairs.read()
