"""Tests for counter, histogram and summary operators against hand-computed results."""

from spanloom.functions.times import HOUR
from spanloom.operators.charts import with_bucket
from spanloom.operators.counters import compute_point_increases, aggregate_rate_series
from spanloom.operators.exp_histograms import (
    compute_exp_quantiles,
    merge_exp_histograms,
)
from spanloom.operators.histograms import (
    with_bucket_quantiles,
    compute_histogram_deltas,
    merge_histograms,
)
from spanloom.operators.summaries import get_latest_quantiles, aggregate_observations
from spanloom.schemas import DELTA
from tests.builders import T0, at, table
from tests.support import assert_rows


def _make_series(values, step=100, **overrides):
    return [
        {"at": n * step, "metric_value": value, **overrides}
        for n, value in enumerate(values)
    ]


def test_counter_decrease_is_treated_as_reset(spark, either_size):
    points = table(
        spark,
        "metrics_sum",
        _make_series([10.0, 15.0, float("nan"), None, 3.0, 9.0])[::-1],
    )
    result = compute_point_increases(points).select(
        "metric_value", "increase", "per_second"
    )
    assert_rows(
        result,
        [(10.0, None, None), (15.0, 5.0, 0.05), (3.0, 3.0, 0.01), (9.0, 6.0, 0.06)],
    )


def test_non_monotonic_sums_can_decrease_and_deltas_pass_through(spark):
    points = _make_series([10.0, 4.0], is_monotonic=False) + _make_series(
        [7.0, 2.0], temporality=DELTA
    )
    result = compute_point_increases(table(spark, "metrics_sum", points)).select(
        "metric_value", "increase", "per_second"
    )
    assert_rows(
        result,
        [(10.0, None, None), (4.0, -6.0, -0.06), (7.0, 7.0, None), (2.0, 2.0, 0.02)],
    )


def test_series_key_ignores_attribute_order_and_avoids_string_collisions(
    spark, either_size
):
    points = [
        {"at": 0, "metric_value": 1.0, "point_attributes": {"a": "1", "b": "2"}},
        *[
            {"at": 90, "metric_value": value, "point_attributes": {"b": "2", "a": "1"}}
            for value in (3.0, 4.0, 4.0)
        ],
        {"at": 45, "metric_value": 2.0, "point_attributes": {"a": "1,b=2"}},
    ]
    result = compute_point_increases(table(spark, "metrics_sum", points)).select(
        "metric_value", "increase"
    )
    assert_rows(result, [(1.0, None), (4.0, 3.0), (2.0, None)])


def test_increase_is_assigned_to_time_bucket_of_its_point(spark):
    points = _make_series([0.0, 7200.0, 7200.0], step=3 * 3600)
    points[2]["ts"] = at(5 * 3600)
    points += [{**points[1], "ts": at(wrong_second)} for wrong_second in (0, 9 * 3600)]
    rates = aggregate_rate_series(table(spark, "metrics_sum", points), HOUR)
    assert_rows(rates, [(at(3 * 3600), 7200.0, 2.0), (at(5 * 3600), 0.0, 0.0)])


def _make_histogram_point(second, counts, total=None, bounds=(10.0, 20.0), **overrides):
    return {
        "at": second,
        "bucket_counts": counts,
        "explicit_bounds": bounds,
        "obs_sum": total,
        **overrides,
    }


def test_decrease_in_any_bucket_is_treated_as_histogram_reset(spark, either_size):
    points = [
        _make_histogram_point(0, [1, 1, 1], 30.0),
        _make_histogram_point(100, [2, 3, 1], 50.0),
        _make_histogram_point(150, [9, 9], 0.0),
        _make_histogram_point(160, [9, 9], 0.0, bounds=[5.0]),
        _make_histogram_point(200, [9, 2, 9], 70.0),
        _make_histogram_point(300, [9, 2, 9]),
    ]
    deltas = compute_histogram_deltas(table(spark, "metrics_histogram", points)).select(
        "delta_counts", "delta_sum", "was_reset"
    )
    assert_rows(
        deltas,
        [([1, 2, 0], 20.0, False), ([9, 2, 9], 70.0, True), ([0, 0, 0], None, False)],
    )


def test_merges_histograms_and_computes_quantiles(spark):
    points = [
        _make_histogram_point(0, [2, 2, 0], 40.0, temporality=DELTA),
        _make_histogram_point(1, [0, 4, 2], None, temporality=DELTA),
        _make_histogram_point(2, [0, 4, 0], 60.0, temporality=DELTA, service_name=None),
        _make_histogram_point(3, [5], 5.0, bounds=[], temporality=DELTA),
    ]
    merged = merge_histograms(
        compute_histogram_deltas(table(spark, "metrics_histogram", points)),
        ["service_name"],
    )
    bounds = [10.0, 20.0]
    expected = [
        ("shop", bounds, [2, 6, 2], 10, 10.0),
        (None, bounds, [0, 4, 0], 4, 15.0),
        ("shop", [], [5], 5, 1.0),
    ]
    assert_rows(merged, expected)
    levels = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p95": 0.95}
    quantiles = with_bucket_quantiles(merged, levels).select("service_name", *levels)
    assert_rows(
        quantiles, [("shop", 0.0, 5.0, 15.0, 20.0), (None, 10.0, 11.0, 15.0, 19.5)]
    )


def _make_exponential_point(second, scale, offset, counts, **overrides):
    return {
        "at": second,
        "exp_scale": scale,
        "positive_offset": offset,
        "positive_counts": counts,
        **overrides,
    }


def _get_nonempty_buckets(spark, points):
    merged = merge_exp_histograms(
        table(spark, "metrics_exp_histogram", points), ["metric_name"]
    )
    return merged.where("count > 0").select("merged_scale", "sign", "index", "count")


def test_merge_downscales_negative_and_positive_bucket_indexes(spark):
    points = [
        _make_exponential_point(0, 2, -5, [1, 2, 4, 8, 16, 32, 64], temporality=DELTA),
        _make_exponential_point(1, 0, 0, [100], temporality=DELTA),
    ]
    assert_rows(
        _get_nonempty_buckets(spark, points),
        [(0, 1, -2, 1), (0, 1, -1, 30), (0, 1, 0, 196)],
    )


def test_missing_bucket_triggers_reset_but_scale_change_does_not(spark, either_size):
    points = [
        _make_exponential_point(0, 1, 0, [1, 1, 1]),
        _make_exponential_point(100, 0, 0, [3, 1, 5]),
        _make_exponential_point(200, 0, 1, [10, 50], zero_count=2),
        _make_exponential_point(300, 0, 0, [0, 10, 50], zero_count=3),
    ]
    assert_rows(
        _get_nonempty_buckets(spark, points),
        [(0, 0, 0, 3), (0, 1, 0, 1), (0, 1, 1, 10), (0, 1, 2, 55)],
    )


def test_exp_quantiles_cover_negative_zero_and_positive_buckets(spark):
    non_positive_fields = {
        "zero_count": 2,
        "negative_offset": 0,
        "negative_counts": [2, 2],
        "temporality": DELTA,
    }
    points = table(
        spark,
        "metrics_exp_histogram",
        [
            _make_exponential_point(0, 0, 2, [4], **non_positive_fields),
            _make_exponential_point(0, 3, 0, [9], service_name=None),
        ],
    )
    merged = merge_exp_histograms(points, ["service_name"], with_bucket([], HOUR))
    result = compute_exp_quantiles(
        merged, {"p10": 0.1, "p40": 0.4, "p50": 0.5, "p90": 0.9}
    )
    assert_rows(
        result,
        [
            ("shop", T0, 0, 10, -3.0, -1.0, 0.0, 7.0),
            (None, T0, 3, 0, None, None, None, None),
        ],
    )


def test_aggregates_summaries_across_counter_reset(spark, either_size):
    samples = [(0, 10, 100.0), (100, 14, 120.0), (200, 1, 30.0), (3600, 1, 30.0)]
    points = table(
        spark,
        "metrics_summary",
        [{"at": s, "obs_count": n, "obs_sum": total} for s, n, total in samples],
    )
    assert_rows(
        aggregate_observations(points, HOUR),
        [(T0, 5, 50.0, 10.0), (at(3600), 0, 0.0, None)],
    )


def test_get_latest_quantiles_skips_points_without_quantiles(spark):
    samples = [(0, [(0.5, 1.0)]), (1, [(0.5, 2.0), (0.9, 3.0)]), (2, [])]
    points = table(
        spark,
        "metrics_summary",
        [{"at": second, "quantiles": quantiles} for second, quantiles in samples],
    )
    assert_rows(
        get_latest_quantiles(points).select("quantile_level", "quantile_value"),
        [(0.5, 2.0), (0.9, 3.0)],
    )
