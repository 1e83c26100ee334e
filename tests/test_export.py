"""Tests that exporting a store as payloads and re-ingesting it preserves the data."""

import gzip
import json
import re
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import upper

from spanloom.functions.times import Period
from spanloom.jobs.export import export_signals
from spanloom.jobs.ingest import load_payload_folder
from spanloom.schemas import SIGNAL_TABLES
from spanloom.sources.tables import read_table, read_tables
from spanloom.sources.wire import encode_payloads
from tests.builders import T0_NS, at, append_table_file
from tests.support import assert_rows, physical_plan, settings


@pytest.fixture(scope="module")
def round_trip(spark, data_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    payloads = export_signals(
        spark, str(data_dir / "sf0.001"), str(export_dir / "recording")
    )
    load_payload_folder(spark, str(export_dir / "recording"), str(export_dir / "store"))
    return sorted(payloads.collect()), export_dir / "store"


@pytest.mark.parametrize("name", SIGNAL_TABLES)
def test_round_trip_preserves_column_values(spark, data_dir, round_trip, name):
    stores = data_dir / "sf0.001", round_trip[1]
    original_df, reloaded_df = (
        read_table(spark, str(store), name).drop("received_at") for store in stores
    )
    if name == "log_records":
        original_df = original_df.withColumn("severity_text", upper("severity_text"))
    assert_rows(reloaded_df, original_df)


def test_chunks_are_full_and_ordered_by_time(round_trip):
    for _, group in groupby(round_trip[0], lambda row: row.signal_name):
        chunks = list(group)
        assert [chunk.chunk_no for chunk in chunks] == list(range(len(chunks)))
        assert all(
            prev.record_count == 50 and prev.last_ns <= curr.first_ns
            for prev, curr in pairwise(chunks)
        )


def test_export_filters_by_signal_and_period_and_encodes_non_finite_values(
    spark, tmp_path
):
    values = [float("nan"), float("-inf"), None, 0.0, 7.0]
    for name in SIGNAL_TABLES:
        rows = [
            {"at": n, "metric_value": value, "metric_unit": ""}
            for n, value in enumerate(values)
        ]
        append_table_file(
            tmp_path, name, rows if name in ("spans", "metrics_gauge") else []
        )
    (chunk,) = export_signals(
        spark, str(tmp_path), str(tmp_path / "out"), ["metrics"], Period(end=at(4))
    ).collect()
    (resource_metrics,) = json.loads(chunk.payload, parse_constant=pytest.fail)[
        "resourceMetrics"
    ]
    metrics = resource_metrics["scopeMetrics"][0]["metrics"]
    assert [metric["gauge"]["dataPoints"][0].get("asDouble") for metric in metrics] == [
        "NaN",
        "-Infinity",
        None,
        0.0,
    ]
    expected_point = {"timeUnixNano": str(T0_NS), "attributes": [], "asDouble": "NaN"}
    assert metrics[0] == {
        "name": "m",
        "unit": "",
        "gauge": {"dataPoints": [expected_point]},
    }


def _total_part_file_bytes(directory):
    return sum(part_file.stat().st_size for part_file in directory.rglob("part-*"))


def test_export_writes_all_payloads_compressed(spark, tmp_path):
    append_table_file(
        tmp_path, "spans", [{"at": n, "span_id": f"s{n}"} for n in range(5_000)]
    )
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "work")}):
            chunks = export_signals(
                spark, str(tmp_path), str(tmp_path / "out"), ["traces"]
            ).collect()
    uncompressed_bytes = sum(len(chunk.payload) for chunk in chunks)
    assert (
        _total_part_file_bytes(tmp_path / "out")
        + _total_part_file_bytes(tmp_path / "work")
        < uncompressed_bytes / 4
    )
    assert len(list((tmp_path / "work").glob("*/step-*"))) == 1
    part_files = (tmp_path / "out" / "traces.json").glob("part-*")
    written_lines = [
        line
        for part_file in part_files
        for line in gzip.decompress(part_file.read_bytes()).decode().splitlines()
    ]
    assert sorted(written_lines) == sorted(chunk.payload for chunk in chunks)


def test_records_are_shuffled_once(spark, tmp_path):
    append_table_file(tmp_path, "spans", [{"at": n} for n in range(120)])
    plan = physical_plan(encode_payloads(read_tables(spark, str(tmp_path), ["spans"])))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_duplicates_with_same_timestamp_fill_chunks_across_files_and_tables(
    spark, tmp_path, either_size
):
    for name in SIGNAL_TABLES:
        rows = (
            [{"metric_value": float(n % 3)} for n in range(83)]
            if name in ("metrics_gauge", "metrics_sum")
            else []
        )
        append_table_file(tmp_path, name, rows)
        append_table_file(tmp_path, name, rows)
    chunks = sorted(
        export_signals(spark, str(tmp_path), str(tmp_path / "out")).collect()
    )
    assert [(chunk.chunk_no, chunk.record_count) for chunk in chunks] == list(
        enumerate([50] * 6 + [32])
    )
    values = [
        float(value)
        for chunk in chunks
        for value in re.findall(r'"asDouble":([\d.]+)', chunk.payload)
    ]
    assert sorted(values) == sorted([float(n % 3) for n in range(83)] * 4)


def test_empty_period_exports_no_payloads(spark, tmp_path):
    append_table_file(tmp_path, "spans", [{"at": 10}])
    assert (
        export_signals(
            spark, str(tmp_path), str(tmp_path / "out"), ["traces"], Period(end=at(5))
        ).collect()
        == []
    )
