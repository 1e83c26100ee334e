"""Test helpers for comparing results and inspecting query plans."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def plain(value):
    """Normalize a value so it can be compared across Spark, DuckDB and Python."""
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def _row_sort_key(row: tuple):
    """Sort by non-float values first, so floating-point error does not affect row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in value and type, ignoring order. Doubles use a relative tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(plain, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(store: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the store's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in store.glob("*.parquet"):
        parquet_path = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{parquet_path}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, store: Path) -> None:
    with connect_duckdb(store) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == list(expected.columns)
        assert_rows(actual_df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect the block's `tasks`, `rows_read` and `bytes_shuffled` metrics. The counter is populated on exit."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, scala_context.dagScheduler().numTotalJobs()),
    )
    for stage in map(
        scala_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(
            tasks=stage.numCompleteTasks(),
            rows_read=stage.inputRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )


def inject_write_failure(module: ModuleType, function_name: str, when: str = ""):
    """Return a patch that makes a write function raise OSError for paths containing `when`."""
    original = getattr(module, function_name)

    def failing_write(first_arg, path, *args):
        if when in path:
            raise OSError(f"simulated failure while writing {path}")
        return original(first_arg, path, *args)

    return mock.patch.object(module, function_name, failing_write)
