"""Test trace operators against brute-force results on traces with orphans, cycles, duplicates and long chains."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from spanloom.functions.predicates import is_error_log
from spanloom.operators.correlate import join_logs_to_spans, filter_spans_by_trace_logs
from spanloom.operators.dedup import deduplicate_records
from spanloom.operators.service_graph import (
    build_call_graph,
    compute_transitive_dependencies,
)
from spanloom.operators.span_trees import find_failure_origins, compute_span_depths
from spanloom.operators.traces import self_time_by_operation, summarize_traces
from tests.builders import FAILED, SECOND_NS, T0, T0_NS, make_df, table
from tests.support import assert_rows, physical_plan, settings


def _make_span(span_id, parent_id="", **fields):
    return {"span_id": span_id, "parent_span_id": parent_id, **fields}


@pytest.fixture(scope="module")
def tangled() -> list[dict]:
    """Build small traces with random parent links, a 70-span chain, and a 21-span cycle with a 19-span tail."""
    rng = random.Random(4)
    edges = [
        (f"t{trace_index}", str(n), rng.choice(["", "lost", *map(str, range(size))]))
        for trace_index, size in enumerate(rng.choices(range(1, 12), k=40))
        for n in range(size)
    ]
    edges += [("chain", str(n), str(n + 1)) for n in range(70)]
    edges += [("lasso", str(n), str(n + 1 if n < 39 else 19)) for n in range(40)]
    edges += [("", "", ""), ("", "root", "")]
    spans = []
    for trace_id, span_id, parent_id in edges:
        status = (
            FAILED if trace_id in ("chain", "lasso", "") or rng.random() < 0.8 else {}
        )
        spans.append(
            _make_span(
                span_id,
                parent_id,
                trace_id=trace_id,
                service_name=rng.choice(["a", "b", None]),
                **status,
            )
        )
    return spans


def _trace_ancestor_paths(spans: list[dict]):
    """Yield each span, the path from it through its ancestors, and whether that path reached a cycle."""
    spans_by_id = {(span["trace_id"], span["span_id"]): span for span in spans}
    for span in spans:
        path, current = [], span
        while current is not None and current not in path:
            path.append(current)
            current = spans_by_id.get(
                (span["trace_id"], current["parent_span_id"] or None)
            )
        yield span, path, current is not None


def _make_spans_with_duplicates(spark, spans: list[dict]):
    return table(
        spark,
        "spans",
        [*spans, *[{**span, "at": 1, "parent_span_id": ""} for span in spans[::3]]],
    )


def test_span_depths_match_brute_force_traversal(spark, tangled, either_size):
    expected = [
        (span["trace_id"], span["span_id"])
        + (
            (None, None, None)
            if has_cycle
            else (len(path) - 1, path[-1]["span_id"], path[-1]["service_name"])
        )
        for span, path, has_cycle in _trace_ancestor_paths(tangled)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows(
            compute_span_depths(_make_spans_with_duplicates(spark, tangled)), expected
        )


def test_failure_origins_match_brute_force_traversal(spark, tangled, either_size):
    failed_spans = [span for span in tangled if "status_code" in span]
    parents_of_failed = {
        (span["trace_id"], span["parent_span_id"] or None) for span in failed_spans
    }
    expected = [
        (
            span["trace_id"],
            span["span_id"],
            span["service_name"],
            len(path) - 1,
            top_span["span_id"],
            top_span["service_name"],
        )
        for span, path, _ in _trace_ancestor_paths(failed_spans)
        for top_span in path[-1:]
        if (span["trace_id"], span["span_id"]) not in parents_of_failed
    ]
    assert_rows(
        find_failure_origins(_make_spans_with_duplicates(spark, tangled)), expected
    )


def test_self_time_equals_seconds_not_covered_by_children(spark, either_size):
    rng = random.Random(5)
    spans = [
        _make_span(
            str(n),
            str(rng.choice([0, 0, 0, n, *range(12)])),
            span_name=f"op{n % 5}",
            at=rng.randrange(60),
        )
        | {"duration_ns": rng.choice([0, 1, 1, 2, 3, 25 if n < 20 else 1]) * SECOND_NS}
        for n in range(70)
    ]
    spans[0] |= {"at": 5, "duration_ns": 50 * SECOND_NS}

    def covered_seconds(span: dict) -> set[int]:
        return set(range(span["at"], span["at"] + span["duration_ns"] // SECOND_NS))

    total_ns, self_ns = Counter(), Counter()
    for span in spans:
        children = [
            other
            for other in spans
            if other["parent_span_id"] == span["span_id"] and other is not span
        ]
        total_ns[span["span_name"]] += span["duration_ns"]
        self_ns[span["span_name"]] += (
            len(covered_seconds(span).difference(*map(covered_seconds, children)))
            * SECOND_NS
        )
    result_df = self_time_by_operation(table(spark, "spans", spans + spans[:9]))
    assert_rows(
        result_df,
        [
            ("shop", name, 14, Decimal(total_ns[name]), Decimal(self_ns[name]))
            for name in total_ns
        ],
    )


def test_trace_summaries_count_each_span_once(spark, either_size):
    spans = [
        _make_span("late root", at=2, span_name="second"),
        *[_make_span("root", at=1, service_name=None, span_name="first")] * 3,
        _make_span(
            "child",
            "root",
            at=0,
            duration_ns=9 * SECOND_NS,
            service_name="db",
            **FAILED,
        ),
        _make_span("loop", "loop", at=1),
        *[_make_span(span_id, "missing", at=1) for span_id in ("x", "y")],
        _make_span("stranger", "root", trace_id="other"),
    ]
    expected = [
        ("t", 6, 2, 1, 2, T0_NS, 9 * SECOND_NS, None, "first"),
        ("other", 1, 1, 0, 1, T0_NS, 1, None, None),
    ]
    assert_rows(summarize_traces(table(spark, "spans", spans)), expected)


def test_orphan_count_includes_only_spans_with_missing_parents(spark, either_size):
    parent_ids = {
        "b": "a",
        "d": "b",
        "f": "c",
        "g": "c",
        "h": "d",
        "i": "z",
        "j": "z",
        "k": "",
    }
    spans_df = table(
        spark,
        "spans",
        [_make_span(span_id, parent_id) for span_id, parent_id in parent_ids.items()]
        * 2,
    )
    assert_rows(
        summarize_traces(spans_df).select("span_count", "orphan_spans"), [(8, 5)]
    )


def test_small_trace_summary_uses_one_shuffle_and_one_sort(spark):
    plan = physical_plan(
        summarize_traces(
            table(spark, "spans", [_make_span("root"), _make_span("child", "root")])
        )
    )
    assert (
        plan.count(") Exchange"),
        plan.count(") Sort\n"),
        plan.count("SortAggregate"),
    ) == (1, 1, 0)


def test_max_int64_duration_does_not_overflow(spark):
    max_int64 = 2**63 - 1
    spans_df = table(
        spark,
        "spans",
        [
            _make_span("root", duration_ns=max_int64),
            _make_span("child", "root", duration_ns=5),
        ],
    )
    assert_rows(
        self_time_by_operation(spans_df),
        [("shop", "work", 2, Decimal(max_int64 + 5), Decimal(max_int64))],
    )
    assert_rows(summarize_traces(spans_df).select("length_ns"), [(max_int64 - T0_NS,)])


def test_call_graph_includes_only_calls_between_different_named_services(
    spark, either_size
):
    spans = [
        *[_make_span("root", service_name="web")] * 2,
        *[
            _make_span(
                f"c{n}",
                "root",
                service_name="db",
                duration_ns=n,
                **(FAILED if n else {}),
            )
            for n in range(5)
        ],
        _make_span("own", "root", service_name="web"),
        _make_span("unnamed", "root", service_name=None),
        _make_span("cased", "root", service_name="Web"),
    ]
    expected = [("web", "db", 5, 4, 2.0, 3.8), ("web", "Web", 1, 0, 1.0, 1.0)]
    assert_rows(build_call_graph(table(spark, "spans", spans)), expected)


def test_transitive_dependencies_use_shortest_path_and_handle_cycles(
    spark, either_size
):
    edges_df = make_df(
        spark, "caller string, callee string", ["ab", "bc", "ca", "cd", "ad", "de"]
    )
    pairs_by_hops = {1: "ab bc ca cd ad de", 2: "ac ae ba bd cb ce", 3: "be"}
    assert_rows(
        compute_transitive_dependencies(edges_df),
        [(*pair, n) for n, pairs in pairs_by_hops.items() for pair in pairs.split()],
    )


def test_log_span_join_does_not_fan_out_or_match_empty_ids(spark, either_size):
    spans_df = table(
        spark,
        "spans",
        [
            _make_span("s", span_name="first"),
            _make_span("s", at=1, span_name="resent"),
            _make_span(""),
        ],
    )
    logs_df = table(
        spark,
        "log_records",
        [{"span_id": span_id} for span_id in [*"sssss", "", "lost"]],
    )
    matched = [("s", "first")] * 5
    assert_rows(
        join_logs_to_spans(logs_df, spans_df).select("span_id", "span_name"),
        [*matched, ("", None), ("lost", None)],
    )
    assert_rows(
        join_logs_to_spans(logs_df, spans_df, keep_unmatched=False).select(
            "span_id", "span_name"
        ),
        matched,
    )


def test_filters_for_present_and_absent_trace_logs_are_complementary(
    spark, either_size
):
    spans_df = table(
        spark, "spans", [{"trace_id": trace_id} for trace_id in [*"aaaaa", "b", ""]]
    )
    entries = [("a", "error"), ("a", "ERROR"), ("b", None), ("", "ERROR")]
    logs_df = table(
        spark,
        "log_records",
        [
            {"trace_id": trace_id, "severity_text": severity}
            for trace_id, severity in entries
        ],
    )
    assert_rows(
        filter_spans_by_trace_logs(spans_df, logs_df, is_error_log()).select(
            "trace_id"
        ),
        [("a",)] * 5,
    )
    assert_rows(
        filter_spans_by_trace_logs(
            spans_df, logs_df, is_error_log(), present=False
        ).select("trace_id"),
        [("b",), ("",)],
    )


def test_dedup_compares_all_columns_except_arrival_time(spark):
    logs = [
        {"log_attributes": {"a": "1", "b": "2"}, "arrived": 5},
        {"log_attributes": {"b": "2", "a": "1"}, "arrived": 0},
        {"log_attributes": {"a": "1", "b": "2"}, "body": ""},
        {"log_attributes": {"a": "1"}, "resource_attributes": {"b": "2"}},
    ]
    deduplicated_df = deduplicate_records(table(spark, "log_records", logs)).select(
        "body", "copies", "first_received"
    )
    assert_rows(deduplicated_df, [(None, 2, T0), ("", 1, T0), (None, 1, T0)])
