"""Streaming ingestion of raw lines. Malformed lines go to the `rejected` table and never fail the query."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from spanloom.operators.sizing import run_concurrently, materialize_cache, spread
from spanloom.schemas import WEB_SERVICE
from spanloom.sources import otlp
from spanloom.sources.access_log import to_enriched_logs, parse_access_lines
from spanloom.sources.lines import PAYLOAD_SIGNALS, to_payloads
from spanloom.sources.tables import append_load, append_loads, create_store
from spanloom.streaming.running import AVAILABLE_NOW, Pace, for_each_batch
from spanloom.streaming.sinks import cached


def _get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    reason = when(col("raw_line").isNull(), "unreadable_archive").otherwise(
        col("reason")
    )
    return validated_df.where(col("reason") != "blank").withColumn("reason", reason)


def _iter_table_builders(
    parsed: DataFrame, signals: Sequence[str]
) -> Iterator[tuple[str, Callable[[], DataFrame]]]:
    """Yield (table name, DataFrame builder) pairs.

    Building the plans takes as long as processing a small batch, so it is deferred to run concurrently too.
    """
    yield "rejected", lambda: _get_rejected_rows(
        parsed.withColumnRenamed("payload", "raw_line")
    )
    if "traces" in signals:
        yield "spans", lambda: otlp.span_rows(parsed)
    if "logs" in signals:
        yield "log_records", lambda: otlp.log_rows(parsed)
    if "metrics" in signals:
        metrics = otlp.metric_records(parsed)
        number_points = otlp.number_rows(metrics)
        yield "metrics_gauge", lambda: number_points.where("metric_type = 'gauge'")
        yield "metrics_sum", lambda: number_points.where("metric_type = 'sum'")
        yield "metrics_histogram", lambda: otlp.histogram_rows(metrics)
        yield "metrics_summary", lambda: otlp.summary_rows(metrics)
        yield "metrics_exp_histogram", lambda: otlp.exp_histogram_rows(metrics)


def store_payloads(
    lines: DataFrame,
    store: str,
    feed: str,
    signals: Sequence[str] = PAYLOAD_SIGNALS,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Fan out a stream of payload lines to the tables for `signals`, which must cover every signal in the stream.

    `feed` identifies this input among all writers to the store. Each micro-batch is written with the load id
    `<feed>-<batch>`. A table accepts each load id only once, so retries are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_table(name: str, build_df: Callable[[], DataFrame]) -> None:
            append_load(build_df(), store, name, f"{feed}-{batch_id}")

        with cached(otlp.parse_payloads(to_payloads(spread(batch_df)))) as parsed:
            # Materialize first, or each concurrent write would fill the cache, parsing the same lines on several executors.
            materialize_cache(parsed)
            jobs = (
                (name, partial(write_table, name, build_df))
                for name, build_df in _iter_table_builders(parsed, signals)
            )
            run_concurrently(batch_df.sparkSession, jobs)

    create_store(lines.sparkSession, store)
    return for_each_batch(lines, write_batch, store, feed, pace)


def store_access_log(
    lines: DataFrame,
    store: str,
    feed: str = "access",
    service: str = WEB_SERVICE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Store each access log line as a log record for `service`, with its fields as attributes."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_access_lines(spread(batch_df))) as parsed:
            logs = to_enriched_logs(
                parsed, {"service.name": service}, {"source": service}
            )
            tables = [("log_records", logs), ("rejected", _get_rejected_rows(parsed))]
            append_loads(batch_df.sparkSession, tables, store, f"{feed}-{batch_id}")

    create_store(lines.sparkSession, store)
    return for_each_batch(lines, write_batch, store, feed, pace)
