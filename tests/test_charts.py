"""Tests for measures, chart types, dashboards and saved series on small tables."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from spanloom import dashboards
from spanloom.functions.predicates import equals, is_failed_span
from spanloom.functions.times import HOUR, MINUTE, Period
from spanloom.operators import charts
from spanloom.operators.aggregate import COUNT, Measure, aggregate
from spanloom.operators.search import get_latest_records
from spanloom.sources.tables import read_table
from tests.builders import FAILED, T0, at, append_table_file, table
from tests.support import assert_rows, physical_plan

AMOUNT_FIELD = "span_attributes.amount"


def _make_amount_spans(spark):
    amounts = ["0.100", "0.300", "0.200", "-", "NaN"]
    rows = [
        {"span_attributes": {"amount": amount}, "at": second}
        for amount, second in zip(amounts, (0, 5, 5, 8, 9))
    ]
    return table(spark, "spans", [*rows, {"at": 10}])


def _make_all_measures(field: str) -> dict[str, Measure]:
    simple_aggs = ("count_distinct", "sum", "avg", "min", "max", "last_value", "any")
    return {
        "count": COUNT,
        **{fn: Measure(fn, field) for fn in simple_aggs},
        "quantile": Measure("quantile", field, 0.75),
    }


def test_numeric_aggregates_skip_non_numeric_values(spark, either_size):
    kpi_df = charts.kpi(_make_amount_spans(spark), **_make_all_measures(AMOUNT_FIELD))
    assert_rows(kpi_df, [(6, 5, 0.6, 0.2, 0.1, 0.3, 0.3, "-", 0.25)])


def test_empty_input_returns_zero_counts_and_null_aggregates(spark):
    assert_rows(
        charts.kpi(table(spark, "spans", []), **_make_all_measures("duration_ns")),
        [(0, 0, *[None] * 7)],
    )


def test_duration_sum_does_not_overflow_int64(spark):
    spans = table(spark, "spans", [{"duration_ns": 2**63 - 1}] * 3)
    assert_rows(
        charts.kpi(spans, total=Measure("sum", "duration_ns")),
        [(Decimal(3 * (2**63 - 1)),)],
    )


def test_approx_count_distinct_includes_empty_string_and_skips_null(spark):
    logs = table(
        spark, "log_records", [{"body": body} for body in ("", "a", "a", None)]
    )
    assert_rows(
        charts.kpi(logs, bodies=Measure("count_distinct", "body", exact=False)), [(2,)]
    )


def test_each_measure_has_its_own_filter(spark, either_size):
    services = ["a", "a", "a", "b", "b", None, "ignored"]
    spans = table(
        spark,
        "spans",
        [{"service_name": name, "duration_ns": n} for n, name in enumerate(services)],
    )
    result = aggregate(
        spans,
        ["service_name"],
        of_a=Measure("quantile", "duration_ns", 0.5, equals("service_name", "a")),
        slow=Measure("quantile", "duration_ns", 0.5, "duration_ns BETWEEN 2 AND 5"),
    )
    assert_rows(result, [("a", 1.0, 2.0), ("b", None, 3.5), (None, None, 5.0)])


@pytest.mark.parametrize(
    "arguments",
    [("p95", "x"), ("count", "x"), ("avg",), ("quantile", "x"), ("quantile", "x", 95)],
)
def test_measure_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Measure(*arguments)


def test_breakdown_ranks_by_value_then_key_with_nulls_last(spark, either_size):
    spans = table(
        spark,
        "spans",
        [{"service_name": name} for name in (None, "b", "a", "B", "c", "c")],
    )
    for descending, expected_order in (
        (True, ["c", "B", "a", "b", None]),
        (False, ["B", "a", "b", None, "c"]),
    ):
        ranked_df = charts.breakdown(
            spans, ["service_name"], descending=descending, n=COUNT
        )
        assert_rows(
            ranked_df.select("place", "service_name"),
            enumerate(expected_order, start=1),
        )


def test_ratio_is_null_when_denominator_is_zero(spark):
    spans = table(
        spark,
        "spans",
        [FAILED, {}, {}, {}, {**FAILED, "service_name": "idle", "duration_ns": 0}],
    )
    numerator = Measure("count", where=is_failed_span())
    denominator = Measure("count", where="duration_ns > 0")
    assert_rows(
        charts.ratio(spans, numerator, denominator, ["service_name"]),
        [("shop", 1, 4, 0.25), ("idle", 1, 0, None)],
    )


def test_top_k_time_series_uses_same_groups_in_every_bucket(spark):
    rows = [{"service_name": None}] * 3 + [
        {"service_name": name, "at": 3600} for name in ("late", "late", None)
    ]
    series = charts.top_k_time_series(
        table(spark, "spans", rows), HOUR, ["service_name"], 1, n=COUNT
    )
    assert_rows(series, [(None, 1, T0, 3), (None, 1, at(3600), 1)])


def test_stacked_chart_table_fills_empty_buckets(spark):
    rows = [
        {"service_name": name, "at": second}
        for name, second in [("a.b", 0), (None, 130), ("c", 130), ("c", 180)]
    ]
    chart = charts.build_stacked_chart_table(
        table(spark, "spans", rows),
        COUNT,
        "service_name",
        ["a.b"],
        Period(T0, at(180)),
        MINUTE,
    )
    assert chart.columns == ["bucket_start", "a.b", "other"]
    assert_rows(chart, [(T0, 1, 0), (at(60), 0, 0), (at(120), 0, 2)])


def test_latest_records_are_ordered_by_nanosecond_timestamp(spark):
    logs = table(
        spark,
        "log_records",
        [{"ts_ns": n, "body": body} for n, body in [(1, "x"), (2, "b"), (2, None)]],
    )
    assert_rows(get_latest_records(logs, ["body"], 2), [(1, None), (2, "b")])


def test_dashboard_applies_period_and_bucket_width(spark, tmp_path):
    append_table_file(
        tmp_path, "spans", [{"at": second} for second in (-1, 0, 59, 60, 120)]
    )
    append_table_file(tmp_path, "log_records", [])
    tiles = dashboards.render(
        spark,
        str(tmp_path),
        dashboards.service_performance("shop"),
        Period(T0, at(120)),
        MINUTE,
    )
    requests = tiles.where(col("tile").endswith("requests")).select(
        "bucket_start", "figure"
    )
    assert_rows(requests, [(None, 3.0), (T0, 2.0), (at(60), 1.0)])


def test_tiles_on_same_table_share_one_scan(spark, data_dir):
    plan = physical_plan(
        dashboards.render(spark, str(data_dir / "sf0.001"), dashboards.system_metrics())
    )
    assert plan.count("metrics_gauge.parquet") == 1


def _make_filter_term(field_name, test_op, operand, clause_no=0, negated=False) -> dict:
    return dict(
        clause_no=clause_no,
        field_name=field_name,
        test_op=test_op,
        operand=operand,
        negated=negated,
    )


SAVED_CHART_CASES = [
    (
        {"filter_terms": [_make_filter_term(AMOUNT_FIELD, "greater", "0.15")]},
        2.0,
        (2, 2, "ok"),
    ),
    (
        {
            "filter_terms": [
                _make_filter_term(AMOUNT_FIELD, "greater", "0.15", negated=True)
            ]
        },
        4.0,
        (4, 4, "ok"),
    ),
    (
        {"filter_terms": [_make_filter_term(AMOUNT_FIELD, "greater", "lots")]},
        0.0,
        (0, 0, "no_rows"),
    ),
    (
        {
            "filter_terms": [
                _make_filter_term(AMOUNT_FIELD, "equals", "-"),
                _make_filter_term(AMOUNT_FIELD, "wildcard", "0.*"),
            ]
        },
        4.0,
        (4, 4, "ok"),
    ),
    (
        {
            "filter_terms": [
                _make_filter_term(AMOUNT_FIELD, "phrase", "3"),
                _make_filter_term("duration_ns", "equals", "1", 1),
            ]
        },
        1.0,
        (1, 1, "ok"),
    ),
    (
        {"filter_terms": [_make_filter_term("service_name", "equals", None)]},
        0.0,
        (0, 0, "no_rows"),
    ),
    (
        {
            "filter_terms": [
                _make_filter_term("Service_Name", "equals", "shop", negated=True)
            ]
        },
        6.0,
        (6, 6, "unknown_field"),
    ),
    ({"agg_fn": "avg", "field_name": "span_name"}, None, (6, 0, "no_values")),
    ({"agg_fn": "max", "field_name": "ts"}, None, (6, 0, "no_values")),
    (
        {"agg_fn": "sum", "field_name": "span_name.length"},
        None,
        (6, 0, "unknown_field"),
    ),
    (
        {"agg_fn": "count_distinct", "field_name": "span_attributes.`odd' key"},
        0.0,
        (6, 0, "no_values"),
    ),
    ({"agg_fn": "count_distinct", "field_name": "span_attributes"}, 6.0, (6, 6, "ok")),
    (
        {"agg_fn": "quantile", "field_name": AMOUNT_FIELD, "quantile_level": 1.0},
        0.3,
        (6, 3, "ok"),
    ),
    ({"agg_fn": "quantile", "field_name": AMOUNT_FIELD}, None, (6, 3, "ok")),
    ({"agg_fn": "sum"}, None, (6, 0, "no_values")),
]
