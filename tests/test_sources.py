"""Tests for parsing raw input into rows. The corrupt archives and lines are synthetic."""

import gzip
import json
import random
import tarfile
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from spanloom.sources import archives, otlp
from spanloom.sources.access_log import (
    to_enriched_logs,
    build_log_payloads,
    parse_access_lines,
    to_compact_logs,
)
from spanloom.sources.archives import extract_archive_lines
from spanloom.sources.legacy import convert_legacy_logs, convert_legacy_spans
from spanloom.sources.lines import (
    to_payloads,
    validate_signals,
    read_lines,
    write_payload_files,
)
from spanloom.sources.tables import read_table
from tests.builders import (
    T0,
    T0_NS,
    access_line,
    make_archive,
    lines,
    payload,
    table,
    tar,
)
from tests.support import assert_rows


def _make_payloads_df(spark, signal: str, *texts: str):
    return to_payloads(lines(spark, texts, f"in/{signal}.json"))


def _parse_valid_payloads(payloads):
    return otlp.parse_payloads(payloads).where("reason IS NULL")


def test_span_rows_apply_defaults_and_preserve_nanosecond_precision(spark):
    start = T0_NS + 1
    records = [
        {
            "spanId": "bare",
            "startTimeUnixNano": start,
            "endTimeUnixNano": start + 2,
            "kind": 5,
            "status": {"code": 2},
        },
        {
            "spanId": "backwards",
            "startTimeUnixNano": str(start),
            "endTimeUnixNano": "7",
            "kind": 9,
            "extra": [{}],
        },
        {
            "startTimeUnixNano": str(start),
            "kind": -1,
            "events": [{"timeUnixNano": str(start), "name": "retry"}],
        },
        {"spanId": "zero", "startTimeUnixNano": "0"},
        {"spanId": "timeless"},
    ]
    spans = otlp.span_rows(
        _make_payloads_df(
            spark, "traces", payload("traces", *records, service=None), "{}"
        )
    )
    columns = (
        "span_id",
        "ts_ns",
        "duration_ns",
        "span_kind",
        "status_code",
        "service_name",
        "span_events",
    )
    expected = [
        ("bare", start, 2, "SPAN_KIND_CONSUMER", "STATUS_CODE_ERROR", None, []),
        ("backwards", start, 0, "SPAN_KIND_UNSPECIFIED", "STATUS_CODE_UNSET", None, []),
        (
            "",
            start,
            0,
            "SPAN_KIND_UNSPECIFIED",
            "STATUS_CODE_UNSET",
            None,
            [(T0, "retry", {})],
        ),
    ]
    assert_rows(spans.select(*columns), expected)


TYPED_VALUES = [
    ("twice", {"stringValue": "first"}),
    ("text", {"stringValue": " é "}),
    ("int", {"intValue": 2**53 + 1}),
    ("bool", {"boolValue": False}),
    ("list", {"arrayValue": {"values": [{"intValue": "1"}]}}),
    ("nothing", {}),
    ("twice", {"doubleValue": 0.1}),
]


def test_typed_attributes_are_converted_to_strings(spark):
    record = {
        "startTimeUnixNano": 1,
        "attributes": [{"key": key, "value": value} for key, value in TYPED_VALUES],
    }
    payloads = _make_payloads_df(spark, "traces", payload("traces", record))
    expected = [
        ("text", "string", " é "),
        ("int", "int", "9007199254740993"),
        ("bool", "bool", "false"),
        ("list", "array", '{"values":[{"intValue":"1"}]}'),
        ("nothing", "empty", ""),
        ("twice", "double", "0.1"),
    ]
    assert_rows(
        otlp.span_attribute_rows(payloads).select(
            "attr_key", "value_kind", "stored_text"
        ),
        expected,
    )
    assert_rows(
        otlp.span_rows(payloads).select("span_attributes"),
        [({key: text for key, _, text in expected},)],
    )


def test_log_timestamp_falls_back_to_observed_time(spark):
    records = [
        {
            "timeUnixNano": "0",
            "observedTimeUnixNano": 5,
            "severityText": "Warn",
            "body": {"stringValue": ""},
        },
        {"timeUnixNano": "6", "observedTimeUnixNano": "9", "body": {"intValue": "42"}},
        {"observedTimeUnixNano": "0"},
    ]
    logs = otlp.log_rows(_make_payloads_df(spark, "logs", payload("logs", *records)))
    expected = [(5, "WARN", "", ""), (6, None, "42", None)]
    assert_rows(logs.select("ts_ns", "severity_text", "body", "body_text"), expected)


def test_number_points_accept_int_or_double_and_use_only_scalar_labels(spark):
    attributes = [{"key": key, "value": value} for key, value in TYPED_VALUES]
    records = [
        {
            "name": "g",
            "gauge": {
                "dataPoints": [{"timeUnixNano": 1, "asDouble": "NaN"}, {"asInt": 1}]
            },
        },
        {
            "sum": {
                "dataPoints": [
                    {"timeUnixNano": "2", "asInt": "7", "attributes": attributes},
                    {"timeUnixNano": 3},
                ]
            }
        },
    ]
    points = otlp.number_rows(
        otlp.metric_records(
            _make_payloads_df(spark, "metrics", payload("metrics", *records))
        )
    )
    expected = [
        ("g", "gauge", float("nan"), None, None, ""),
        ("", "sum", 7.0, 0, False, "bool=false,int=9007199254740993,text= é "),
        ("", "sum", None, 0, False, ""),
    ]
    columns = (
        "metric_name",
        "metric_type",
        "metric_value",
        "temporality",
        "is_monotonic",
        "labels",
    )
    assert_rows(points.select(*columns), expected)


def _corrupt_texts(texts: list[str], copies: int) -> list[str]:
    rng = random.Random(8)
    fragments = ["", *'{}[]",:\\-.0e \t', "null", "9" * 25, '"":{},', "\\u12", "é"]
    corrupted = []
    for text in texts * copies:
        position = rng.randint(0, len(text))
        corrupted.append(
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.choice([0, 1, 1, 9]) :]
        )
    return corrupted


def _is_strict_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_fuzzed_lines_are_classified_correctly_without_raising(spark, data_dir):
    payload_texts, access_texts = (
        _corrupt_texts(
            pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")[
                "raw_line"
            ].to_pylist(),
            copies,
        )
        for name, copies in (("otlp_lines", 20), ("access_lines", 10))
    )
    access_df = parse_access_lines(lines(spark, access_texts))
    is_object = col("log_attributes").isNotNull()
    assert_rows(
        access_df.select("line_id", is_object),
        enumerate(map(_is_strict_json_object, access_texts), start=1),
    )

    valid_line_ids = [
        (line_id,)
        for line_id, text in enumerate(payload_texts, start=1)
        if _is_strict_json_object(text)
    ]
    traces, logs, metrics = (
        _make_payloads_df(spark, signal, *payload_texts)
        for signal in ("traces", "logs", "metrics")
    )
    for payloads in (traces, logs, metrics):
        assert_rows(_parse_valid_payloads(payloads).select("line_id"), valid_line_ids)
    flatten_funcs = (
        otlp.number_rows,
        otlp.histogram_rows,
        otlp.summary_rows,
        otlp.exp_histogram_rows,
    )
    point_dfs = [flatten(otlp.metric_records(metrics)) for flatten in flatten_funcs]
    assert all(
        df.toArrow().num_rows
        for df in (
            to_compact_logs(access_df),
            otlp.span_rows(traces),
            otlp.log_rows(logs),
        )
    )
    assert all(df.toArrow().num_rows for df in point_dfs)


def test_signal_detection_requires_exact_basename_match(spark):
    signal_by_path = {"logs.json": "logs", "a/b/traces.json": "traces"}
    signal_by_path |= dict.fromkeys(["logs.json/x", "mylogs.json", "Logs.json"])
    lines_df = table(
        spark,
        "otlp_lines",
        [{"file_name": path, "raw_line": "{}"} for path in signal_by_path],
    )
    parsed_df = otlp.parse_payloads(to_payloads(lines_df))
    expected = [
        (path, signal, None if signal else "unknown_file")
        for path, signal in signal_by_path.items()
    ]
    assert_rows(parsed_df.select("file_name", "signal_name", "reason"), expected)


def test_validate_signals_defaults_to_all_signals():
    assert validate_signals([]) == ["traces", "logs", "metrics", "nginx"]
    assert validate_signals(["nginx", "logs"]) == ["logs", "nginx"]
    with pytest.raises(ValueError, match="profiles"):
        validate_signals(["profiles"])


def test_extracts_only_top_level_members_of_valid_archives(spark):
    tar_bytes = tar(
        {
            "logs.json": b"one\r\n\n\xff\rtwo",
            "old/traces.json": b"no",
            "metrics.json": None,
            "notes": b"no",
        }
    )
    valid_archive = gzip.compress(tar_bytes)
    oversized_member = tarfile.TarInfo("logs.json")
    oversized_member.size = 2**80
    contents = {
        "whole": valid_archive,
        "no members": make_archive(),
        "no checksum": valid_archive[:-4],
        "wrong checksum": valid_archive[:-8] + bytes(8),
        "cut in content": gzip.compress(tar_bytes[:516]),
        "cut in header": gzip.compress(tar_bytes[:1100]),
        "absurd size": gzip.compress(oversized_member.tobuf(tarfile.GNU_FORMAT)),
        "no gzip": tar_bytes,
        "empty": b"",
    }
    archives_df = table(
        spark,
        "otlp_archives",
        [{"archive_name": name, "archive_bytes": b} for name, b in contents.items()],
    )
    expected = [("whole/logs.json", line) for line in ("one\r", "", "\ufffd\rtwo")]
    expected += [(name, None) for name in list(contents)[2:]]
    assert_rows(
        extract_archive_lines(archives_df).select("file_name", "raw_line"), expected
    )


def test_invalid_access_lines_have_rejection_reason(spark):
    reasons = {
        " \t": "blank",
        access_line()[:-1]: "bad_json",
        "[]": "bad_json",
        '{"time_local":null}': "no_time",
        '{"time_local":20250603}': "bad_time",
        f"\t{access_line()} ": None,
    }
    assert_rows(
        parse_access_lines(lines(spark, reasons)).select("raw_line", "reason"),
        reasons.items(),
    )


def test_converts_access_line_to_compact_and_enriched_logs(spark):
    line = access_line(status=503, request="", body_bytes_sent=None, source="edge")
    parsed_df = parse_access_lines(lines(spark, [f" {line}\r", "no json"]))
    columns = ("ts", "service_name", "severity_text", "body", "log_attributes")
    attributes = {"status": "503", "request": "", "source": "web"}
    assert_rows(
        to_compact_logs(parsed_df, "web").select(*columns),
        [(T0, "web", "INFO", " 503 -", attributes)],
    )
    enriched_df = to_enriched_logs(
        parsed_df, {"service.name": "web"}, {"source": "web"}
    ).select(*columns)
    assert_rows(
        enriched_df,
        [
            (
                T0,
                "web",
                None,
                line,
                {**attributes, "time_local": "03/Jun/2025:00:00:00 +0000"},
            )
        ],
    )


def test_access_lines_are_chunked_in_timestamp_then_line_id_order(spark, either_size):
    seconds = [n % 7 for n in range(120)]
    logs = to_compact_logs(
        parse_access_lines(
            lines(spark, [access_line(s, n=n) for n, s in enumerate(seconds, start=1)])
        )
    )
    sorted_line_ids = sorted(
        range(1, 121), key=lambda line_id: (seconds[line_id - 1], line_id)
    )
    chunks = sorted(build_log_payloads(logs).collect())
    assert [chunk.record_count for chunk in chunks] == [50, 50, 20]
    for chunk in chunks:
        expected_ids = sorted_line_ids[50 * chunk.chunk_no :][:50]
        records = json.loads(chunk.payload)["resourceLogs"][0]["scopeLogs"][0][
            "logRecords"
        ]
        assert [
            int(record["attributes"][0]["value"]["stringValue"]) for record in records
        ] == expected_ids
        assert (chunk.first_line_id, chunk.last_line_id) == (
            expected_ids[0],
            expected_ids[-1],
        )
        assert (
            records[0]["timeUnixNano"]
            == records[0]["observedTimeUnixNano"]
            == str(chunk.first_ns)
        )
        assert records[0]["attributes"][-1] == {
            "key": "source",
            "value": {"stringValue": "nginx-demo"},
        }


def test_logs_round_trip_through_payload_files(spark, data_dir, tmp_path):
    logs = to_compact_logs(
        parse_access_lines(read_table(spark, str(data_dir / "sf0.01"), "access_lines"))
    )
    write_payload_files(
        {"logs": build_log_payloads(logs).repartition(3)}, str(tmp_path / "out")
    )
    reloaded_logs = otlp.log_rows(to_payloads(read_lines(spark, str(tmp_path / "out"))))
    columns = (
        "ts_ns",
        "severity_text",
        "severity_number",
        "body",
        "log_attributes",
        "resource_attributes",
    )
    assert_rows(reloaded_logs.select(*columns), logs.select(*columns))


def test_invalid_legacy_durations_become_null(spark):
    durations = {
        1.5: 1_500_000,
        0.0000026: 3,
        **dict.fromkeys([-1.0, float("nan"), float("inf"), 1e13, None]),
    }
    legacy_df = table(
        spark,
        "legacy_stream",
        [{"row_type": "span", "duration_ms": ms} for ms in durations],
    )
    assert_rows(
        convert_legacy_spans(legacy_df).select("duration_ms", "duration_ns"),
        durations.items(),
    )


def test_legacy_string_attributes_take_precedence_over_numeric(spark):
    row = {
        "row_type": "log",
        "string_attributes": {"both": ""},
        "number_attributes": {"both": 1.0, "code": 200.0},
    }
    merged_df = convert_legacy_logs(table(spark, "legacy_stream", [row])).select(
        col("log_attributes")
    )
    assert_rows(merged_df, [({"both": "", "code": "200"},)])


def test_payload_cannot_spoof_or_collide_with_end_of_line_sentinel(spark):
    valid_payload = payload("logs", {"timeUnixNano": "1"})
    cases = {
        f'{valid_payload},{{"_line_ends_here":true}}] junk': "bad_json",
        f"{valid_payload},{valid_payload}": "bad_json",
        valid_payload.replace('"1"}', '"1", "x": tru}'): "bad_json",
        valid_payload.replace('"1"', "01"): "bad_json",
        valid_payload[:-1]: "bad_json",
        "null": "bad_json",
        '{"_line_ends_here":true,' + valid_payload[1:]: None,
        '{"resourceLogs": 5}': None,
        valid_payload.replace('"1"}', '"1", "attributes": "of another type"}'): None,
    }
    payloads = _make_payloads_df(spark, "logs", *cases)
    assert_rows(
        otlp.parse_payloads(payloads).select("line_id", "reason"),
        enumerate(cases.values(), 1),
    )
    assert_rows(otlp.log_rows(payloads).select("line_id"), [(7,), (9,)])


def test_rejects_timestamp_with_three_digit_day(spark):
    texts = [
        access_line(time_local=f"{day}/Jun/2025:14:05:09 +0200")
        for day in ("3", "03", "003")
    ]
    reasons = parse_access_lines(lines(spark, texts)).select("line_id", "reason")
    assert_rows(reasons, [(1, None), (2, None), (3, "bad_time")])


def test_timestamp_overflowing_int64_nanos_is_preserved_and_exported_last(spark):
    texts = [access_line(time_local="01/Jan/2325:00:00:00 +0000"), access_line()]
    chunks = sorted(
        build_log_payloads(
            to_compact_logs(parse_access_lines(lines(spark, texts))), size=1
        ).collect()
    )
    assert [chunk.first_line_id for chunk in chunks] == [2, 1]
    assert '"timeUnixNano":"11202710400000000000"' in chunks[1].payload


def test_memory_error_is_not_treated_as_archive_corruption(monkeypatch):
    content = make_archive(logs="one\ntwo")
    monkeypatch.setattr(archives, "_HELD_BYTES", 3)
    assert list(archives._read_validated_lines(content, ["logs.json"])) == [
        ("logs.json", [b"one\n", b"two"])
    ]
    monkeypatch.setattr(
        archives._BoundedGzipReader, "read", mock.Mock(side_effect=MemoryError)
    )
    with pytest.raises(MemoryError):
        archives._read_validated_lines(content, ["logs.json"])
