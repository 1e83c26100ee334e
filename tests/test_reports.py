"""Tests for period-filtered reports across all tile types, and for exact values in formatted labels."""

import decimal
import random
from dataclasses import replace

import pytest

from spanloom import dashboards
from spanloom.functions.times import HOUR, Period
from spanloom.operators.aggregate import COUNT
from spanloom.operators.event_tiles import SearchTile, TableTile
from spanloom.operators.long_decimals import sum_decimal_strings
from spanloom.operators.metric_tiles import MetricTile
from spanloom.reports import report
from tests.builders import FAILED, at, append_table_file, make_df, table
from tests.support import assert_rows


def test_period_report_matches_filtered_full_report(spark, data_dir):
    tiles = [*dashboards.runtime_metrics(), *dashboards.reliability()[:-1]]
    tiles.append(
        MetricTile(
            "cpu",
            "gauge",
            "system.cpu.utilization",
            "avg",
            by=["point_attributes.state"],
        )
    )
    store = str(data_dir / "sf0.01")
    period = Period(at(30 * 3600), at(36 * 3600))
    period_rows = report(spark, store, tiles, period).collect()
    assert {row.tile for row in period_rows} == {tile.name for tile in tiles}
    assert_rows(
        period_rows, report(spark, store, tiles).where(period.holds("bucket_start"))
    )


def test_exp_histogram_quantile_uses_only_deltas_within_period(spark, tmp_path):
    append_table_file(
        tmp_path,
        "metrics_exp_histogram",
        [{"at": -5, "positive_counts": [9, 0]}, {"positive_counts": [9, 4]}],
    )
    median_tile = MetricTile(
        "median", "exponential histogram", "m", "quantile", 0.5, over_time=False
    )
    assert_rows(
        report(spark, str(tmp_path), [median_tile], Period(at(0))),
        [("median", 3.0, None)],
    )
    with pytest.raises(ValueError, match="has no figure"):
        replace(median_tile, metric_type="gauge")


def test_tile_definitions_set_sort_order_fields_and_limit(spark, tmp_path, either_size):
    service_names = [None, "a", "a", "b", "c", "c"]
    append_table_file(
        tmp_path,
        "spans",
        [{"service_name": name, "at": n // 3} for n, name in enumerate(service_names)],
    )
    tiles = [
        TableTile("quietest", "spans", COUNT, ["service_name"], descending=False),
        SearchTile("oldest", "spans", ["service_name"], newest_first=False, limit=3),
    ]
    expected = [("quietest", *row) for row in enumerate([None, "b", "a", "c"], 1)]
    expected += [("oldest", *row) for row in enumerate([None, "a", "a"], 1)]
    assert_rows(
        report(spark, str(tmp_path), tiles).select("tile", "place", "service_name"),
        expected,
    )


def test_labels_round_half_up_and_means_rank_beyond_double_precision(spark, tmp_path):
    midpoint_span = {"span_name": "half", "duration_ns": 1_005_000}
    long_spans = [
        {"span_name": name, "duration_ns": 2**60 + n} for n, name in enumerate("ab")
    ]
    append_table_file(
        tmp_path,
        "spans",
        [midpoint_span] * 1995 + [midpoint_span | FAILED] * 3 + long_spans,
    )
    append_table_file(tmp_path, "log_records", [])
    rows = report(spark, str(tmp_path), dashboards.incident()).collect()
    labels = {(row.tile, row.detail): row.label for row in rows}
    assert [labels["requests", None], labels["error_rate", None]] == ["2,000", "0.2%"]
    assert labels["slowest", "half"] == "1.01 ms"
    assert {row.detail: row.place for row in rows if row.place} == {
        "b": 1,
        "a": 2,
        "half": 3,
    }


def test_sum_decimal_strings_matches_python_decimal(spark):
    rng = random.Random(0)

    def random_digits() -> str:
        return "".join(rng.choices("00599", k=rng.choice([1, 2, 3, 9, 50])))

    rows = [
        (n % 150, f"{rng.choice(['', '-'])}{random_digits()}.{random_digits()}")
        for n in range(400)
    ]
    with decimal.localcontext(prec=200, rounding=decimal.ROUND_HALF_UP):
        sums = [
            sum(decimal.Decimal(amount) for key, amount in rows if key == group)
            for group in range(150)
        ]
        rounded = [total.quantize(decimal.Decimal("0.01")) for total in sums]
        expected = [
            (group, total < 0, *f"{abs(total):f}".split("."))
            for group, total in enumerate(rounded)
        ]
    assert_rows(
        sum_decimal_strings(
            make_df(spark, "key int, amount string", rows), ["key"], "amount", 2
        ),
        expected,
    )
