"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from spanloom.functions.predicates import is_failed_span
from spanloom.functions.times import HOUR, SECOND, Period
from spanloom.operators.aggregate import COUNT, Measure
from spanloom.operators.charts import time_series
from spanloom.plans.catalog import load_reference_sql
from spanloom.plans.live import queries as live
from spanloom.session import BATCH_ROWS_KEY
from spanloom.sources import files
from spanloom.sources.tables import append_load, read_table, stream_table
from spanloom.streaming import filters, ingest
from spanloom.streaming.alerts import ErrorRateAlerts
from spanloom.streaming.charts import LiveChart
from spanloom.streaming.correlation import ErrorPairs, thin_copies
from spanloom.streaming.counters import CounterIncreases
from spanloom.streaming.filters import store_deduplicated_spans
from spanloom.streaming.ingest import store_payloads
from spanloom.streaming.ordering import SET_ASIDE_PATH
from spanloom.streaming.running import Pace
from tests.builders import (
    FAILED,
    T0,
    access_line,
    at,
    append_table_file,
    make_span_payload,
    table,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    inject_write_failure,
    settings,
)

H, DAY = 3_600, 86_400

INPUT_TABLES_BY_QUERY = {
    live.stream_payloads_to_tables: ["otlp_lines"],
    live.tail_access_log: ["access_lines"],
    live.live_tail_errors: ["log_records"],
    live.live_service_series: ["spans"],
    live.live_web_kpis: ["access_lines"],
    live.live_ingest_stats: ["otlp_lines", "access_lines"],
    live.live_counter_deltas: ["metrics_sum"],
    live.live_span_dedup: ["spans"],
    live.live_error_correlation: ["spans", "log_records"],
}


def _copy_tables_incrementally(source: Path, target: Path, table_names: list[str]):
    """Copy tables in four batches by arrival time, yielding after each.

    Each batch's file modification time is set 8 days earlier than the previous batch's.
    """
    boundaries = [at(second) for second in (-9 * DAY, 37_000, 86_395, 130_005, 9 * DAY)]
    for batch_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        in_batch = (pc.field("received_at") >= start) & (pc.field("received_at") < end)
        for name in table_names:
            append_table_file(
                target, name, pq.read_table(source / f"{name}.parquet").filter(in_batch)
            )
            os.utime(
                max((target / f"{name}.parquet").iterdir()),
                (time.time() - batch_index * 8 * DAY,) * 2,
            )
        yield


@pytest.mark.parametrize(
    "query", INPUT_TABLES_BY_QUERY, ids=lambda query: query.__name__
)
def test_incremental_runs_with_restarts_match_reference_sql(
    spark, data_dir, tmp_path, query
):
    for _ in _copy_tables_incrementally(
        data_dir / "sf0.01", tmp_path / "in", INPUT_TABLES_BY_QUERY[query]
    ):
        result_df = query(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_matches_sql(result_df, load_reference_sql(query), data_dir / "sf0.01")


def test_incremental_alerts_match_reference_sql(spark, data_dir, tmp_path):
    alerts = ErrorRateAlerts(spark, str(tmp_path / "out"), ">", 0.1)
    for _ in _copy_tables_incrementally(data_dir / "sf0.01", tmp_path, ["spans"]):
        alerts.follow(stream_table(spark, str(tmp_path), "spans")).awaitTermination()
    alerts.finish(stream_table(spark, str(tmp_path), "spans"))
    result_df = alerts.read().withColumnRenamed("bucket_start", "hour_start")
    assert_matches_sql(
        result_df, load_reference_sql(live.live_threshold_alerts), data_dir / "sf0.01"
    )


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a function that appends rows to an input table and returns a stream over the whole table."""

    def append_and_stream(table_name: str, *rows: dict):
        append_table_file(tmp_path / "in", table_name, rows)
        return stream_table(spark, str(tmp_path / "in"), table_name)

    return append_and_stream


def _crash_after_next_update(monkeypatch, job_class) -> None:
    """Fail the stream once, after the sink writes a batch but before Spark commits it to the checkpoint."""
    original_update = job_class._update

    def update_and_crash(*args):
        monkeypatch.setattr(job_class, "_update", original_update)
        original_update(*args)
        raise OSError("simulated crash")

    monkeypatch.setattr(job_class, "_update", update_and_crash)


def _run_hourly_chart(rows, tmp_path, **measures) -> LiveChart:
    chart = LiveChart(rows, str(tmp_path / "out"), HOUR, **measures)
    chart.follow().awaitTermination()
    return chart


def test_live_chart_matches_batch_time_series_for_all_measures(
    spark, data_dir, tmp_path
):
    amount_field = "span_attributes.app.order.amount"
    measures = {
        fn: Measure(fn, amount_field)
        for fn in ("count_distinct", "sum", "avg", "min", "max", "last_value", "any")
    }
    measures |= {
        "failed": Measure("count", where=is_failed_span()),
        "busy_ns": Measure("sum", "duration_ns"),
        "services": Measure("count_distinct", "service_name", exact=False),
        "largest": Measure("quantile", amount_field, 1, exact=False),
    }
    for _ in _copy_tables_incrementally(data_dir / "sf0.001", tmp_path, ["spans"]):
        chart = _run_hourly_chart(
            stream_table(spark, str(tmp_path), "spans"), tmp_path, **measures
        )
    assert_rows(
        chart.read(),
        time_series(read_table(spark, str(tmp_path), "spans"), HOUR, **measures),
    )


def test_live_chart_rejects_exact_quantiles(tmp_path, arriving):
    with pytest.raises(ValueError, match="exact=False"):
        _run_hourly_chart(
            arriving("spans"), tmp_path, median=Measure("quantile", "duration_ns", 0.5)
        )


def test_live_chart_counts_retried_batch_and_late_row_exactly_once(
    tmp_path, arriving, monkeypatch
):
    measures = {"spans": COUNT, "mean": Measure("avg", "duration_ns")}
    _run_hourly_chart(
        arriving("spans", {"duration_ns": 10}, {"at": 30 * DAY}), tmp_path, **measures
    )
    _crash_after_next_update(monkeypatch, LiveChart)
    with pytest.raises(StreamingQueryException):
        _run_hourly_chart(
            arriving("spans", {"duration_ns": 20, "arrived": 31 * DAY}),
            tmp_path,
            **measures,
        )
    assert_rows(
        _run_hourly_chart(arriving("spans"), tmp_path, **measures).read(),
        [(T0, 2, 15.0), (at(30 * DAY), 1, 1.0)],
    )


def test_running_live_chart_picks_up_new_files(tmp_path, arriving):
    chart = LiveChart(arriving("spans", {}), str(tmp_path / "out"), HOUR, spans=COUNT)
    assert chart.read().isEmpty()
    query = chart.follow(Pace(SECOND / 5))
    try:
        query.processAllAvailable()
        append_table_file(tmp_path / "next", "spans", [{}, {}])
        (tmp_path / "next" / "spans.parquet").rename(
            tmp_path / "in" / "spans.parquet" / "next"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(chart.read(), [(T0, 3)])


def test_distinct_count_recovers_from_failure_between_table_writes(tmp_path, arriving):
    def run_chart(*service_names):
        spans_df = arriving(
            "spans", *[{"service_name": name} for name in service_names]
        )
        return _run_hourly_chart(
            spans_df,
            tmp_path,
            spans=COUNT,
            services=Measure("count_distinct", "service_name"),
        )

    run_chart("a", "a", None)
    with inject_write_failure(files, "write_text", when="figures"), pytest.raises(
        StreamingQueryException
    ):
        run_chart("a", "b")
    assert_rows(run_chart("b").read(), [(T0, 6, 2)])


def test_stale_counter_points_are_ignored_across_restarts(
    spark, tmp_path, arriving, monkeypatch, either_size
):
    def stream_points(*points):
        return arriving(
            "metrics_sum",
            *[
                {"arrived": arrival, "at": ts, "metric_value": value}
                for arrival, ts, value in points
            ],
        )

    increases = CounterIncreases(spark, str(tmp_path / "out"))
    increases.follow(
        stream_points((100, 10, 5.0), (100, 20, 7.0), (100, 20, 8.0), (200, 20, 99.0))
    ).awaitTermination()
    _crash_after_next_update(monkeypatch, CounterIncreases)
    with pytest.raises(StreamingQueryException):
        increases.follow(
            stream_points((300, 15, 6.0), (300, 30, 10.0))
        ).awaitTermination()
    increases.follow(stream_points((400, 30, 11.0), (500, 40, 4.0))).awaitTermination()
    expected = [(5.0, None), (8.0, 3.0), (10.0, 2.0), (4.0, 4.0)]
    assert_rows(increases.read().select("metric_value", "increase"), expected)


@pytest.fixture
def remembered_ids(monkeypatch):
    """Return a function that lists the deduplication state row count after each micro-batch so far."""
    queries = []
    original_append = filters.append_to_files

    def start_and_record_query(*args):
        queries.append(original_append(*args))
        return queries[-1]

    monkeypatch.setattr(filters, "append_to_files", start_and_record_query)
    return lambda: [
        state.numRowsTotal
        for query in queries
        for progress in query.recentProgress
        for state in progress.stateOperators
    ]


def test_dedup_drops_duplicates_two_days_apart_then_evicts_state(
    spark, tmp_path, arriving, remembered_ids
):
    store_path = str(tmp_path / "out")

    def run_dedup(*rows):
        store_deduplicated_spans(
            arriving("spans", *rows), store_path
        ).awaitTermination()
        return remembered_ids()[-1]

    run_dedup({"span_id": "early", "arrived": -DAY})
    run_dedup({"span_id": "other", "at": 2 * DAY, "arrived": DAY})
    run_dedup(
        {"span_id": "early", "arrived": DAY}, {"span_id": "early", "arrived": DAY + 1}
    )
    assert run_dedup({"span_id": "much later", "at": 9 * DAY}) == 1
    assert_rows(
        read_table(spark, store_path, "spans").select("span_id"),
        [("early",), ("other",), ("much later",)],
    )
    assert_rows(
        spark.read.parquet(f"{store_path}/{SET_ASIDE_PATH}").select("received_at"),
        [(at(DAY + 1),)],
    )


def test_dedup_result_is_independent_of_row_order(spark, tmp_path):
    duplicates = [
        {"service_name": "a", "arrived": 1},
        {"service_name": "c"},
        {"service_name": "b"},
    ]
    append_table_file(
        tmp_path,
        "spans",
        [
            *duplicates,
            *[{**row, "span_id": "reversed"} for row in reversed(duplicates)],
        ],
    )
    deduplicated_df = live.live_span_dedup(spark, str(tmp_path))
    assert_rows(
        deduplicated_df.select("span_id", "service_name"),
        [("s", "b"), ("reversed", "b")],
    )
    assert_matches_sql(
        deduplicated_df, load_reference_sql(live.live_span_dedup), tmp_path
    )


def test_alert_waits_for_allowed_lateness_and_is_written_once(
    spark, tmp_path, arriving
):
    alerts = ErrorRateAlerts(spark, str(tmp_path / "out"), ">=", 0.5)
    clock_skewed_span = {"at": H + 1199, "arrived": H + 599, **FAILED}
    alerts.follow(arriving("spans", FAILED, clock_skewed_span)).awaitTermination()
    assert alerts.read().isEmpty()
    on_time_span = {"at": H - 1, "arrived": H + 599}
    late_span = {"at": H - 1, "arrived": H + 600}
    alerts.follow(
        arriving("spans", on_time_span, late_span, {"at": H + 1300, **FAILED})
    ).awaitTermination()
    assert_rows(alerts.read(), [("shop", T0, 2, 1, 0.5)])
    for _ in range(2):
        alerts.finish(arriving("spans"))
    assert_rows(alerts.read(), [("shop", T0, 2, 1, 0.5), ("shop", at(H), 2, 2, 1.0)])


def test_buffered_rows_are_joined_after_crash(spark, tmp_path, arriving, monkeypatch):
    pairs = ErrorPairs(spark, str(tmp_path / "out"))

    def run_join(arrival_second: int, spans: str, logs: str):
        span_rows = [
            {"span_id": span_id, "arrived": arrival_second, **FAILED}
            for span_id in spans
        ]
        log_rows = [
            {"span_id": span_id, "arrived": arrival_second, "severity_text": "error"}
            for span_id in logs
        ]
        pairs.follow(
            arriving("spans", *span_rows), arriving("log_records", *log_rows)
        ).awaitTermination()

    _crash_after_next_update(monkeypatch, ErrorPairs)
    with pytest.raises(StreamingQueryException):
        run_join(0, spans="aacd", logs="bd")
    run_join(H, spans="b", logs="aa")
    run_join(H + 1, spans="", logs="c")
    run_join(9 * DAY, spans="a", logs="a")
    assert_rows(
        pairs.read().select("span_id", "body"), [("a", None), ("b", None), ("d", None)]
    )


def test_streams_can_be_chained(spark, tmp_path, arriving):
    ingest_path = str(tmp_path / "loaded")
    dedup_path = str(tmp_path / "deduplicated")
    for second in (1, DAY):
        lines_df = arriving(
            "otlp_lines", {"raw_line": make_span_payload(0, second), "arrived": second}
        )
        store_payloads(lines_df, ingest_path, "lines").awaitTermination()
        store_deduplicated_spans(
            stream_table(spark, ingest_path, "spans"), dedup_path
        ).awaitTermination()
        chart = _run_hourly_chart(
            stream_table(spark, dedup_path, "spans"), tmp_path, spans=COUNT
        )
    assert_rows(chart.read(), [(T0, 2), (at(DAY), 1)])


def test_micro_batch_is_read_once_before_table_writes(
    spark, tmp_path, arriving, monkeypatch
):
    lines_read = spark.sparkContext.accumulator(0)
    read_counts_at_write = []

    @udf
    def count_reads(line):
        lines_read.add(1)
        return line

    def record_count_and_append(*args):
        read_counts_at_write.append(lines_read.value)
        return append_load(*args)

    monkeypatch.setattr(ingest, "append_load", record_count_and_append)
    lines_df = arriving(
        "otlp_lines", *[{"raw_line": make_span_payload(second)} for second in range(5)]
    )
    store_payloads(
        lines_df.withColumn("raw_line", count_reads("raw_line")),
        str(tmp_path / "out"),
        "lines",
    ).awaitTermination()
    assert read_counts_at_write == [5] * 8 and lines_read.value == 5


def test_ingest_handles_empty_batches_and_duplicate_null_or_malformed_lines(
    spark, tmp_path, arriving
):
    # The truncated line is synthetic test data.
    edge_cases = [
        {"line_id": 1, "raw_line": text}
        for text in (
            make_span_payload(1),
            make_span_payload(1),
            None,
            "",
            "{}",
            '{"cut',
        )
    ]
    output_path = str(tmp_path / "out")
    for rows in ([], [*edge_cases, {"file_name": None, "raw_line": "{}"}]):
        store_payloads(
            arriving("otlp_lines", *rows), output_path, "lines"
        ).awaitTermination()
    assert_rows(
        read_table(spark, output_path, "spans").select("span_id"), [("s1",), ("s1",)]
    )
    expected = [
        (None, "unreadable_archive"),
        ('{"cut', "bad_json"),
        ("{}", "unknown_file"),
    ]
    assert_rows(
        read_table(spark, output_path, "rejected").select("raw_line", "reason"),
        expected,
    )


def test_duplicate_burst_is_pruned_without_losing_join_matches(
    spark, tmp_path, arriving
):
    duplicates = [
        {"arrived": decisecond / 10, **FAILED} for decisecond in range(10_000, 50_001)
    ]
    assert (
        thin_copies(
            table(spark, "spans", duplicates).select("span_id", "received_at"), HOUR
        ).count()
        < 40
    )
    arrivals = {
        "too early": 999.9 - H,
        "early": 1_000 - H,
        "late": 5_000 + H,
        "too late": 5_000.1 + H,
    }
    logs = [
        {"body": body, "arrived": second, "severity_text": "ERROR"}
        for body, second in arrivals.items()
    ]
    logs += [{**row, "body": "resent", "severity_text": "ERROR"} for row in duplicates]
    pairs = ErrorPairs(spark, str(tmp_path / "out"))
    pairs.follow(
        arriving("spans", *duplicates), arriving("log_records", *logs)
    ).awaitTermination()
    assert_rows(pairs.read().select("body"), [("early",), ("late",), ("resent",)])


@pytest.mark.parametrize("timestamp_type", ["INT96", "TIMESTAMP_MICROS"])
def test_streams_and_reader_handle_extreme_timestamps(spark, tmp_path, timestamp_type):
    timestamps = [
        "01/Jan/0001:00:00:00 +0200",
        "10/Oct/1582:00:00:00 +0000",
        "31/Dec/9999:23:59:59 -0200",
    ]
    raw_lines = [
        access_line(),
        *[access_line(time_local=timestamp) for timestamp in timestamps],
    ]
    append_table_file(
        tmp_path, "access_lines", [{"raw_line": line} for line in raw_lines]
    )
    with settings(spark, {"spark.sql.parquet.outputTimestampType": timestamp_type}):
        assert (
            live.tail_access_log(spark, str(tmp_path), str(tmp_path / "store")).count()
            == 4
        )
        assert live.live_web_kpis(spark, str(tmp_path)).count() == 4
    assert_rows(
        read_table(
            spark, str(tmp_path / "store"), "log_records", Period(T0, at(1))
        ).select("ts"),
        [(T0,)],
    )


def test_unordered_backlog_is_processed_in_order_with_bounded_state(
    spark, tmp_path, arriving, remembered_ids
):
    spans = [
        {"span_id": f"s{n}", "at": n * H, "arrived": n * H + delay}
        for n in range(1200)
        for delay in (0, 20 * H)
    ]
    for offset in range(3):
        backlog_df = arriving("spans", *spans[offset::3][::-1])
    store_path = str(tmp_path / "out")
    with settings(spark, {BATCH_ROWS_KEY: "600"}):
        with inject_write_failure(files, "move", when="slice=2"), pytest.raises(
            StreamingQueryException
        ):
            store_deduplicated_spans(backlog_df, store_path).awaitTermination()
        store_deduplicated_spans(backlog_df, store_path).awaitTermination()
    assert_rows(
        read_table(spark, store_path, "spans").select("span_id"),
        [(f"s{n}",) for n in range(1200)],
    )
    assert max(remembered_ids()) < 400


def test_rows_days_out_of_order_are_quarantined(spark, tmp_path, arriving):
    alerts = ErrorRateAlerts(spark, str(tmp_path / "alerts"), ">", 0.1)
    pairs = ErrorPairs(spark, str(tmp_path / "pairs"))
    for second in (3 * DAY, 0):
        spans_df = arriving("spans", {"at": second, **FAILED})
        queries = [
            store_deduplicated_spans(spans_df, str(tmp_path / "once")),
            alerts.follow(spans_df),
        ]
        for query in [*queries, pairs.follow(spans_df, arriving("log_records"))]:
            query.awaitTermination()
    for output_dir in ("once", "alerts", "pairs"):
        assert_rows(
            spark.read.parquet(str(tmp_path / output_dir / SET_ASIDE_PATH)).select(
                "received_at"
            ),
            [(T0,)],
        )


def test_finalized_alerts_reject_new_spans(spark, tmp_path, arriving):
    arriving("spans", FAILED)
    assert (
        live.live_threshold_alerts(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).count()
        == 1
    )
    arriving("spans", {"at": DAY, **FAILED})
    with pytest.raises(
        StreamingQueryException, match="were finished, but more spans arrived"
    ):
        live.live_threshold_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
