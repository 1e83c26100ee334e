"""Tests for latency baselines, log template mining and dashboard proposals against known ground truth."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from spanloom.functions.times import HOUR
from spanloom.operators.anomalies import learn_baselines, score_latency
from spanloom.operators.log_patterns import count_patterns
from spanloom.operators.proposals import UnknownServiceError
from spanloom.operators.topics import propose_topics
from spanloom.plans.catalog import load_reference_sql
from spanloom.plans.learning.queries import (
    latency_anomalies,
    log_patterns,
    propose_dashboard,
    propose_topic_dashboards,
)
from spanloom.schemas import CHART_TABLES
from spanloom.sources.tables import read_table
from tests.builders import table
from tests.support import assert_rows, connect_duckdb


def test_detects_slow_hours_in_held_out_spans(spark):
    rng = random.Random(6)
    operations = {
        f"op{n}": (10 ** rng.uniform(5, 9), rng.uniform(0.05, 0.8)) for n in range(20)
    }

    def make_spans(
        name: str, count: int, hour: int = 0, slowdown: float = 1
    ) -> list[dict]:
        median_ns, sigma = operations[name]
        durations = [
            int(median_ns * slowdown * rng.lognormvariate(0, sigma))
            for _ in range(count)
        ]
        return [
            {"span_name": name, "at": hour * 3600, "duration_ns": duration}
            for duration in durations
        ]

    training = [
        span
        for name in operations
        for span in make_spans(name, 200) + make_spans(name, 10, slowdown=50)
    ]
    training += [{"span_name": "rare"}] * 9
    holdout = [
        s
        for name in operations
        for hour in range(12)
        for s in make_spans(name, 20, hour, 1 if hour % 4 else 3)
    ]
    baselines = learn_baselines(table(spark, "spans", training))
    scored = score_latency(
        table(spark, "spans", [*holdout, {"span_name": "rare"}]), baselines, HOUR
    ).collect()
    confusion_matrix = Counter(
        (row.bucket_start.timestamp() // 3600 % 4 == 0, row.unhealthy) for row in scored
    )
    assert len(scored) == 240
    assert confusion_matrix[True, True] >= 57 and confusion_matrix[False, True] <= 2


def test_latency_anomalies_have_exact_medians_and_bounded_thresholds(spark, data_dir):
    store = data_dir / "sf0.1"
    expected = connect_duckdb(store).sql(
        load_reference_sql(latency_anomalies, "hourly_and_usual_medians")
    )
    rows = latency_anomalies(spark, str(store)).collect()
    assert_rows([row[:6] for row in rows], expected.fetchall())
    assert all(
        1.2 * row.expected_ns < row.limit_ns < 5 * row.expected_ns
        for row in rows
        if row.expected_ns
    )
    assert any(row.unhealthy for row in rows)


def test_recovers_templates_from_log_messages(spark, either_size):
    rng = random.Random(7)
    # Synthetic templates and their counts. Placeholders: {w} is any word, {c} is one of ten words, {n} is a number.
    templates = {
        "user {w} signed in from {w} today": 30,
        "{w} left the queue after {n}ms": 30,
        "search for {w} found {n} wares": 3000,
        "wait for lock took {n} ms": 30,
        "call to 10.0.{n}.{n}:80 failed: connection refused": 30,
        "call to 10.0.{n}.{n}:80 failed: timed out": 30,
        "welcome {w} {w}": 200,
        "payment for {w} accepted": 200,
        "payment for {w} declined": 30,
        "payment for {w} refunded": 9,
        "moved from {c} to {c}": 2000,
        "disk is nearly full": 1,
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "{c}":
            return rng.choice("abcdefghij") * 3
        return "".join(
            rng.choices(
                string.ascii_lowercase if match[0] == "{w}" else string.digits, k=6
            )
        )

    logs = [
        {"body": re.sub(r"\{.\}", fill_placeholder, template)}
        for template, n in templates.items()
        for _ in range(n)
    ]
    result = count_patterns(table(spark, "log_records", logs)).select(
        "pattern", "log_count"
    )
    assert_rows(
        result,
        [
            (re.sub(r"\S*\{.\}\S*", "<*>", template), n)
            for template, n in templates.items()
        ],
    )


def test_edge_case_log_bodies_are_parsed_without_truncation(spark):
    stack_frames = [f"\n\tat shop.run(shop.src:{n})" for n in range(5000)]
    pattern_by_body = {
        None: None,
        " \n": "",
        '{"user":"a \\" b","ok":true,"n":5}': '{"user":<*>,"ok":<*>,"n":<*>}',
        f"crash{''.join(stack_frames)}\ncaused by disk": "crash at <*> caused by disk",
        f"crash{stack_frames[0]}\ncaused by network": "crash at <*> caused by network",
    }
    logs = table(spark, "log_records", [{"body": body} for body in pattern_by_body])
    assert_rows(
        count_patterns(logs).select("example", "pattern"), pattern_by_body.items()
    )


def test_patterns_have_low_cardinality_and_cover_all_logs(spark, data_dir):
    store = str(data_dir / "sf0.1")
    pattern_count, log_count = (
        log_patterns(spark, store)
        .agg(count_distinct("pattern"), F.sum("log_count"))
        .first()
    )
    assert log_count == read_table(spark, store, "log_records").count()
    assert pattern_count < log_count / 200


def test_unknown_service_error_suggests_closest_names(spark, data_dir):
    with pytest.raises(UnknownServiceError, match="the closest are [Cc]heckout"):
        propose_dashboard(spark, str(data_dir / "sf0.001"), "chekout")


def test_propose_topics_skips_topics_without_data(spark):
    tables = {
        name: table(spark, name, [{}] if name == "log_records" else [])
        for name in CHART_TABLES
    }
    assert propose_topics(tables, ["errors", "system"]).isEmpty()
    assert_rows(
        propose_topics(tables).select("topic", "source_table").distinct(),
        [("overview", "log_records")],
    )
    with pytest.raises(ValueError, match="unknown topics"):
        propose_topics(tables, ["weather"])
