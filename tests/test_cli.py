"""End-to-end CLI tests, from raw files to reports. All recordings are synthetic."""

import pytest

from spanloom.cli import main
from spanloom.sources.tables import read_table
from tests.builders import (
    FAILED,
    access_line,
    make_archive,
    at,
    append_table_file,
    make_log_payload,
    make_span_payload,
)
from tests.support import assert_rows


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def raw(tmp_path):
    contents = {
        "archives/a.tar.gz": make_archive(
            traces=make_span_payload(10, 70), logs=make_log_payload(20)
        ),
        "payloads/traces.json": f"{make_span_payload(130)}\nno json".encode(),
        "access/access.log": access_line(30, status=500).encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_ingests_three_sources_into_one_queryable_store(spark, run, raw, capsys):
    store = raw / "store"
    run("load-archives", raw / "archives", store)
    run("ingest", raw / "payloads", store, "--signals", "traces")
    run("tail", raw / "access", store)

    run(
        "dashboard",
        "service:shop",
        store,
        "--start",
        "2025-06-03T00:01",
        "--bucket",
        60,
        "--output",
        raw / "tiles",
    )
    requests = spark.read.parquet(str(raw / "tiles")).where("tile = 'hourly_requests'")
    assert_rows(
        requests.select("bucket_start", "figure"), [(at(60), 1.0), (at(120), 1.0)]
    )
    labels = (
        spark.read.parquet(str(raw / "tiles"))
        .dropna(subset="label")
        .select("tile", "label")
    )
    assert_rows(
        labels,
        [
            ("requests", "2"),
            ("errors", "0"),
            ("avg_latency", "0.00 ms"),
            ("p99_latency", "0.00 ms"),
        ],
    )

    run("query", "verify_load", store, "--output", raw / "loaded")
    row_counts = (
        spark.read.parquet(str(raw / "loaded"))
        .where("loaded")
        .select("table_name", "row_count")
    )
    assert_rows(row_counts, [("spans", 3), ("log_records", 2), ("web_logs", 1)])

    run(
        "sql",
        "SELECT concat('spans:', count(*)) FROM spans",
        store,
        "--end",
        "2025-06-03T00:02",
    )
    assert "spans:2" in capsys.readouterr().out

    run("merge", store, raw / "merged")
    assert spark.read.parquet(str(raw / "merged")).count() == 3


def test_replay_reports_selected_signals(spark, run, raw):
    input_args = (
        "--archives",
        raw / "archives",
        "--access-log",
        raw / "access" / "access.log",
    )
    run(
        "replay",
        raw / "out",
        *input_args,
        "--signals",
        "logs",
        "nginx",
        "--length",
        60,
        "--output",
        raw / "report",
    )
    report = spark.read.parquet(str(raw / "report")).select(
        "signal_name", "payloads", "length_ns"
    )
    assert_rows(report, [("logs", 1, 10**10), ("nginx", 1, 10**10)])


def test_quarantine_and_in_place_migration(run, raw, capsys):
    run("quarantine", raw / "payloads", raw / "access", raw / "sorted")
    assert "bad_json" in capsys.readouterr().out
    append_table_file(
        raw / "old",
        "legacy_stream",
        [{"row_type": "span", "old_service": "cart", "duration_ms": 2.5}],
    )
    run("migrate", raw / "old", raw / "old")
    run("dashboard", "services", raw / "old")
    assert "2500000.0" in capsys.readouterr().out


def test_exported_access_log_is_ingested_and_rebased(spark, run, raw):
    run("export", raw / "access", raw / "payloads" / "exported")
    run("ingest", raw / "payloads", raw / "store", "--signals", "traces", "logs")
    run("rebase", raw / "store", raw / "rebased", "--start", "2025-06-03T01:00")
    logs = read_table(spark, str(raw / "rebased"), "log_records")
    assert_rows(logs.select("ts", "body"), [(at(3_500), "- 500 -")])
    run("tail", raw / "access", raw / "rebased")
    assert read_table(spark, str(raw / "rebased"), "log_records").count() == 2


def test_streaming_queries_and_alerts_resume_from_checkpoints(spark, run, tmp_path):
    for second in (0, 7_200):
        append_table_file(tmp_path / "store", "spans", [{"at": second, **FAILED}])
        path_args = (tmp_path / "store", tmp_path / "chart")
        run(
            "catch-up",
            "live_service_series",
            *path_args,
            "--output",
            tmp_path / str(second),
        )
    assert spark.read.parquet(str(tmp_path / "7200")).count() == 2
    for flags, expected_buckets in (((), [at(0)]), (("--finish",), [at(0), at(7_200)])):
        output_dir = tmp_path / f"raised{len(expected_buckets)}"
        run(
            "alert",
            tmp_path / "store",
            tmp_path / "alerts",
            "--threshold",
            0.5,
            *flags,
            "--output",
            output_dir,
        )
        assert_rows(
            spark.read.parquet(str(output_dir)).select("bucket_start"),
            zip(expected_buckets),
        )


def test_scores_later_period_against_stored_baselines(spark, run, tmp_path):
    later_spans = [{"at": 3_600, "duration_ns": 110}, {"at": 7_200, "duration_ns": 900}]
    append_table_file(tmp_path, "spans", [{"duration_ns": 100}] * 10 + later_spans)
    run("learn", tmp_path, tmp_path / "baselines", "--end", "2025-06-03T01:00")
    run(
        "score",
        tmp_path,
        tmp_path / "baselines",
        "--start",
        "2025-06-03T01:00",
        "--output",
        tmp_path / "slow",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "slow")).select("bucket_start", "limit_ns"),
        [(at(7_200), 150.0)],
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["replay"], "needs archives"),
        (["query", "nonsense"], "unknown query"),
        (["dashboard", "nonsense"], "unknown dashboard"),
        (["dashboard", "web"], "does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    run, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments, tmp_path)
    assert exc_info.value.code == 1
    assert message in capsys.readouterr().err


def test_list_prints_query_descriptions(run, capsys):
    run("list")
    assert "service_latency: Spans, mean latency" in capsys.readouterr().out


def test_saved_chart_and_named_report_accept_period_and_bucket(spark, run, tmp_path):
    append_table_file(
        tmp_path, "spans", [{"at": second} for second in (10, 70, 80, 200)]
    )
    for name in ("log_records", "metrics_gauge", "metrics_sum"):
        append_table_file(tmp_path, name, [])
    chart = {"series_type": "time", "metric_name": None}
    append_table_file(
        tmp_path,
        "saved_series",
        [{**chart, "tile_name": name} for name in ("wanted", "other")],
    )
    time_args = (
        "--start",
        "2025-06-03T00:01",
        "--end",
        "2025-06-03T00:03",
        "--bucket",
        60,
    )
    run(
        "saved",
        tmp_path,
        "--tile",
        "wanted",
        *time_args,
        "--output",
        tmp_path / "chart",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "chart")), [(1, at(60), "", 2.0)])
    run(
        "query",
        "saved_series_report",
        tmp_path,
        *time_args,
        "--output",
        tmp_path / "all",
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 2
    with pytest.raises(SystemExit):
        run("query", "span_overview", tmp_path, *time_args)
