"""Test user sessionization against hand-computed results."""

from datetime import date

from spanloom.functions.times import MINUTE, Period
from spanloom.jobs.sessions import build_sessions
from spanloom.sources.tables import read_signal
from tests.builders import FAILED, SECOND_NS, T0_NS, append_table_file
from tests.support import assert_rows

GAP_NS = 60 * SECOND_NS


def test_sessions_split_only_when_gap_is_exceeded_and_can_share_traces(spark, tmp_path):
    def make_span(user: str, trace_id: str, offset_ns: int) -> dict:
        return {
            "span_attributes": {"account": user},
            "trace_id": trace_id,
            "ts_ns": T0_NS + offset_ns,
        }

    first_session_spans = [
        make_span("ann", "b", -GAP_NS),
        make_span("ann", "a", 0),
        make_span("ann", "a", 0),
        make_span("ann", "", GAP_NS),
    ]
    other_spans = [
        make_span("ann", "a", 2 * GAP_NS + 1),
        make_span("Ann", "", 5),
        make_span("", "c", 0),
        {"trace_id": "a", **FAILED},
    ]
    append_table_file(
        tmp_path,
        "spans",
        [*first_session_spans, *other_spans, {"trace_id": "", **FAILED}],
    )
    append_table_file(
        tmp_path,
        "log_records",
        [
            {"trace_id": trace_id, "severity_text": "error"}
            for trace_id in ("a", "a", "b", "")
        ],
    )
    build_sessions(
        spark, str(tmp_path), str(tmp_path), "span_attributes.account", MINUTE
    )

    expected = [
        ("ann", T0_NS - GAP_NS, T0_NS + GAP_NS, 3, ["a", "b"], 1, 3),
        ("ann", T0_NS + 2 * GAP_NS + 1, T0_NS + 2 * GAP_NS + 1, 1, ["a"], 1, 2),
        ("Ann", T0_NS + 5, T0_NS + 5, 1, [], 0, 0),
    ]
    assert_rows(read_signal(spark, str(tmp_path), "session").drop("ts"), expected)
    started_on_day_df = read_signal(
        spark, str(tmp_path), "session", period=Period.of_day(date(2025, 6, 3))
    )
    assert_rows(started_on_day_df.drop("ts"), expected[1:])
