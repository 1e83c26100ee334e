"""Tests that each named query matches its reference SQL or stays within its documented tolerance."""

import inspect
import math
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spanloom.plans.catalog import discover_queries, load_reference_sql
from spanloom.session import BATCH_ROWS_KEY, BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from tests.hostile import write_fuzz_store
from tests.support import assert_matches_sql, connect_duckdb, plain, settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]

# Every decision to split a group, batch a backlog or broadcast a table depends on one of these limits.
LOW_LIMITS_CONF = {
    TASK_ROWS_KEY: "40",
    BROADCAST_BYTES_KEY: "0",
    BATCH_ROWS_KEY: "3000",
}

# Queries that return rows for empty input, or that compute input statistics before they run.
NONEMPTY_ON_EMPTY_INPUT = """
    audit_saved_series backfill_cycles checkout_dashboard clamp_timeline error_origins live_web_kpis memory_usage
    merge_reloaded_spans order_amount_p95 rebase_traces_and_logs saved_series_report service_dependency_reach
    service_health_kpis span_overview stacked_chart_table verify_load web_access_dashboard""".split()


class _QueryComparator:
    """Compare queries with their reference SQL on one `store`. Selected queries run concurrently, as they mostly wait."""

    limits: dict[str, str] = {}

    def compare(self, spark, store: Path, name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(store)), load_reference_sql(QUERIES[name]), store
        )

    @pytest.fixture(scope="class")
    @classmethod
    def store(cls, data_dir):
        return data_dir / "sf0.01"

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, store):
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with settings(spark, cls.limits), ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(cls().compare, spark, store, name) for name in names
            }


class TestSampleTables(_QueryComparator):
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestPlansForHugeInputs(_QueryComparator):
    limits = LOW_LIMITS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestHostileTables(_QueryComparator):
    @pytest.fixture(scope="class")
    @classmethod
    def store(cls, spark, data_dir, tmp_path_factory):
        store_dir = tmp_path_factory.mktemp("hostile")
        write_fuzz_store(store_dir, seed=1)
        shutil.copyfile(
            data_dir / "sf0.001" / "saved_series.parquet",
            store_dir / "saved_series.parquet",
        )
        return store_dir

    def compare(self, spark, store: Path, name: str) -> None:
        result = QUERIES[name](spark, str(store))
        sql = load_reference_sql(QUERIES[name])
        if name == "live_span_dedup":
            # Duplicates in this store differ in non-key columns and any one may be kept, so compare only the keys.
            result = result.select(result.columns[:3])
            sql = f"SELECT trace_id, span_id, ts_ns FROM ({sql})"
        assert_matches_sql(result, sql, store)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []


def _collect_approx_and_exact(
    spark, data_dir, name: str, sql_name: str
) -> tuple[list, list]:
    store = data_dir / "sf0.1"
    return (
        QUERIES[name](spark, str(store)).collect(),
        connect_duckdb(store)
        .sql(load_reference_sql(QUERIES[name], sql_name))
        .fetchall(),
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    approx_rows, exact_rows = _collect_approx_and_exact(
        spark, data_dir, "approx_latency_quantiles", "sorted_daily_durations"
    )
    durations = {(service, day): values for service, day, values in exact_rows}
    assert len(approx_rows) == len(durations)
    for service, day, n, *estimates in approx_rows:
        values = durations[service, day]
        assert n == len(values)
        for level, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((level - 0.002) * n))
            max_rank = min(n, math.ceil((level + 0.002) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@pytest.mark.parametrize("counted", ["unique_clients", "attribute_cardinality"])
def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, counted):
    results = _collect_approx_and_exact(
        spark, data_dir, f"approx_{counted}", f"exact_{counted}"
    )
    approx, exact = ({plain(row[:-1]): row[-1] for row in rows} for rows in results)
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(2, 0.05 * count) for key, count in exact.items()
    )
