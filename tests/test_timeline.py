"""Test timestamp clamping and rebasing against hand-computed results and a pure Python replay."""

import io
import json
import re
import tarfile
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from spanloom.functions.payload_times import earliest_time
from spanloom.functions.times import to_nanoseconds
from spanloom.jobs import replay as replay_job
from spanloom.jobs.replay import (
    MissingReplayInputError,
    rebase_store,
    collect_replay_payloads,
    replay,
)
from spanloom.operators.timeline import Cycle, Timeline, with_replay_order
from spanloom.plans.timeline.queries import CYCLE, replay_recording
from spanloom.sources.tables import read_table
from tests.builders import (
    SECOND_NS,
    T0_NS,
    access_line,
    make_archive,
    at,
    make_df,
    lines,
    make_log_payload,
    make_span_payload,
    table,
)
from tests.support import assert_rows, inject_write_failure


def _make_anchors_df(spark, values):
    return make_df(spark, "n int, anchor_ns bigint", enumerate(values))


def test_timeline_bounds_are_5th_and_95th_percentiles(spark, either_size):
    assert Timeline.of(_make_anchors_df(spark, range(100))) == Timeline(5, 95)
    assert Timeline.of(_make_anchors_df(spark, range(19))) == Timeline(0, 18)
    assert Timeline.of(_make_anchors_df(spark, [])) is None


def test_replay_order_clamps_outliers_and_breaks_ties_by_load_order(spark, either_size):
    ordered_df = with_replay_order(
        _make_anchors_df(spark, [5, 99, 0, 7, 9]), Timeline(5, 9), ["n"]
    )
    assert_rows(
        ordered_df.select("place", "anchor_ns"), enumerate([5, 0, 7, 99, 9], start=1)
    )


def test_anchors_are_scaled_and_outliers_keep_offset_from_bounds(spark):
    expected_seconds = {5: 1000, 51: 1023, 95: 1045, 0: 995, 99: 1049}
    timeline = Timeline(to_nanoseconds(at(5)), to_nanoseconds(at(95)))
    cycle = Cycle(at(1000), timedelta(seconds=45))
    rebased_ns = col("anchor_ns") + timeline.offset("anchor_ns", cycle)
    anchors_df = _make_anchors_df(
        spark, [to_nanoseconds(at(second)) for second in expected_seconds]
    )
    assert_rows(
        anchors_df.select("n", rebased_ns),
        enumerate(to_nanoseconds(at(second)) for second in expected_seconds.values()),
    )


def test_zero_length_timeline_maps_to_cycle_start(spark):
    rebased_df = _make_anchors_df(spark, [7]).select(
        Timeline(7, 7).place("anchor_ns", Cycle(at(0)))
    )
    assert_rows(rebased_df, [(T0_NS,)])


def test_replay_rewrites_payloads_by_destination_and_cycle(spark, tmp_path):
    archive_bytes = make_archive(
        traces=f"{make_span_payload(100, 103)}\nno time here",
        logs=make_log_payload(200),
    )
    archives_df = table(
        spark, "otlp_archives", [{"archive_name": "a", "archive_bytes": archive_bytes}]
    )
    payloads_df = collect_replay_payloads(
        archives_df, lines(spark, [access_line(300), access_line(310)])
    )
    result = replay(
        payloads_df,
        str(tmp_path / "out"),
        Cycle(at(0), timedelta(seconds=20)),
        cycles=2,
    )

    schedule = [("traces", "traces", 0), ("logs", "logs", 10), ("nginx", "logs", 20)]
    expected = [
        (signal, dest, *[to_nanoseconds(at(second + 20 * n))] * 2)
        for signal, dest, second in schedule
        for n in (0, 1)
    ]
    assert_rows(
        result.payloads.select(
            "signal_name", "destination", "send_ns", earliest_time("payload")
        ),
        expected,
    )
    first_trace_payload = (
        result.payloads.where("destination = 'traces' AND cycle_no = 0").first().payload
    )
    assert re.findall(r'UnixNano":"(\d+)"', first_trace_payload) == [
        str(T0_NS),
        str(T0_NS + 3 * SECOND_NS),
    ]
    assert {path.name for path in tmp_path.glob("out/payloads/*=*")} == {
        "destination=traces",
        "destination=logs",
    }
    time_range = (to_nanoseconds(at(100)), to_nanoseconds(at(300)), 200 * SECOND_NS)
    assert_rows(
        result.profile, [(signal, 1, 0, *time_range) for signal, _, _ in schedule]
    )


def test_replay_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingReplayInputError, match="needs archives"):
        collect_replay_payloads(None, lines(spark, []))
    with pytest.raises(MissingReplayInputError, match="needs an access log"):
        collect_replay_payloads(None, None, ["nginx"])
    with pytest.raises(MissingReplayInputError, match="no payload"):
        replay(
            collect_replay_payloads(None, lines(spark, ["{}"]), ["nginx"]),
            str(tmp_path / "out"),
            CYCLE,
        )


def test_replay_can_be_retried_after_partial_failure(spark, tmp_path):
    payloads_df = collect_replay_payloads(
        None, lines(spark, [access_line()]), ["nginx"]
    )
    output_path = tmp_path / "out"
    with inject_write_failure(replay_job, "write_new", when="profile"), pytest.raises(
        OSError
    ):
        replay(payloads_df, str(output_path), CYCLE)
    assert not output_path.exists()
    assert replay(payloads_df, str(output_path), CYCLE).payloads.count() == 1


def _read_archive_anchors(store_path):
    for archive_bytes in pq.read_table(store_path / "otlp_archives.parquet")[
        "archive_bytes"
    ].to_pylist():
        try:
            with tarfile.open(fileobj=io.BytesIO(archive_bytes)) as tar:
                members = {
                    member.name: tar.extractfile(member).read()
                    for member in tar
                    if member.isfile()
                }
        except (EOFError, tarfile.TarError):
            continue
        for signal in ("traces", "logs", "metrics"):
            for line in members.get(f"{signal}.json", b"").split(b"\n"):
                if timestamps := re.findall(rb'[tT]imeUnixNano" *: *"(\d+)"', line):
                    yield signal, min(map(int, timestamps))


def _read_access_log_times(store_path):
    for line in pq.read_table(store_path / "access_lines.parquet")[
        "raw_line"
    ].to_pylist():
        try:
            yield to_nanoseconds(
                datetime.strptime(
                    json.loads(line)["time_local"], "%d/%b/%Y:%H:%M:%S %z"
                )
            )
        except (ValueError, TypeError, KeyError):
            continue


def test_full_recording_replay_matches_python_reference(spark, data_dir):
    store_path = data_dir / "sf0.1"
    anchors = [
        *_read_archive_anchors(store_path),
        *(("nginx", ts) for ts in sorted(_read_access_log_times(store_path))[::50]),
    ]
    sorted_anchors = sorted(anchor for _, anchor in anchors)
    lower, upper = (
        sorted_anchors[ventile * len(sorted_anchors) // 20] for ventile in (1, 19)
    )
    expected = Counter()
    for signal, anchor in anchors:
        clamped = sorted([lower, anchor, upper])[1]
        send_ns = to_nanoseconds(CYCLE.start) + (clamped - lower) * to_nanoseconds(
            CYCLE.length
        ) // (upper - lower)
        expected[
            signal,
            signal.replace("nginx", "logs"),
            anchor,
            clamped,
            send_ns,
            anchor + send_ns - clamped,
        ] += 1
    assert (
        Counter(map(tuple, replay_recording(spark, str(store_path)).collect()))
        == expected
    )


def test_rebase_shifts_spans_events_and_logs_of_a_trace_by_same_offset(
    spark, tmp_path, either_size
):
    event = {"event_ts": at(107), "event_name": "retry", "event_attributes": {"n": "1"}}
    spans = [{"trace_id": "a", "at": 100}] * 3 + [
        {"trace_id": "a", "at": 105, "span_events": [event]}
    ]
    spans += [{"trace_id": "", "at": 200}]
    logs = [
        {"trace_id": trace_id, "at": 150, "arrived": 151}
        for trace_id in ("a", "", "unknown")
    ]
    input_dfs = table(spark, "spans", spans), table(spark, "log_records", logs)
    rebase_store(*input_dfs, str(tmp_path / "out"), Cycle(at(0), timedelta(seconds=10)))

    rebased_df = read_table(spark, str(tmp_path / "out"), "spans").select(
        "ts", "duration_ns", "span_events"
    )
    assert_rows(
        rebased_df,
        [(at(0), 1, [])] * 3
        + [(at(5), 1, [(at(7), "retry", {"n": "1"})]), (at(10), 1, [])],
    )
    rebased_df = read_table(spark, str(tmp_path / "out"), "log_records").select(
        "trace_id", "ts", "received_at"
    )
    assert_rows(
        rebased_df,
        [("a", at(50), at(51)), ("", at(5), at(6)), ("unknown", at(5), at(6))],
    )
