"""Read and write the store, a directory that holds each table as `<name>.parquet`.

A table may be a single file or a directory of files. This library's jobs partition it as
`load=<id>/event_date=<UTC date>/`, with each file sorted by service and timestamp.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from spanloom.functions.times import ALL_TIME, Period, utc_date
from spanloom.operators.combine import Tables
from spanloom.operators.sizing import run_concurrently, spread
from spanloom.schemas import METRIC_TABLES, RAW_TABLES, SIGNAL_TABLES, TABLE_SCHEMAS
from spanloom.sources.files import (
    ALL_FILES_OPTIONS,
    exists,
    is_file,
    make_directory,
    read_parquet_like,
    write_new,
)

DATE_COLUMN = "event_date"
ROW_ID_COLUMNS = ("table_no", "file_hash", "row_no")


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def load_path(store: str, name: str, load_id: str) -> str:
    return f"{table_path(store, name)}/load={load_id}"


def _scan(spark: SparkSession, store: str, name: str, period: Period) -> DataFrame:
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(store, name))
    if period != ALL_TIME and DATE_COLUMN in df.columns:
        df = df.where(period.touches(DATE_COLUMN))
    return df.drop("load", DATE_COLUMN)


def read_table(
    spark: SparkSession, store: str, name: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the rows of a table whose `ts` falls within `period`, pruning date partitions outside it."""
    df = _scan(spark, store, name, period)
    if period != ALL_TIME:
        df = df.where(period.holds())
    # Raw text compresses so well that its size on disk understates the cost of parsing it.
    return spread(df) if name in RAW_TABLES else df


def read_points(
    spark: SparkSession, store: str, name: str, period: Period
) -> DataFrame:
    """Like `read_table`, but filter on `ts_ns`, the column that orders the data points of a series."""
    return _scan(spark, store, name, period).where(period.holds_nanos())


def read_tables(
    spark: SparkSession,
    store: str,
    names: Iterable[str] = SIGNAL_TABLES,
    period: Period = ALL_TIME,
) -> dict[str, DataFrame]:
    return {name: read_table(spark, store, name, period) for name in names}


def with_row_ids(tables: Tables) -> Tables:
    """Add `ROW_ID_COLUMNS` to tables read directly from files.

    The IDs identify each row's storage location, so they do not depend on how Spark splits the files.
    """
    file_position = xxhash64("_metadata.file_path"), col("_metadata.row_index")
    return {
        name: df.withColumns(
            dict(zip(ROW_ID_COLUMNS, (lit(table_index), *file_position)))
        )
        for table_index, (name, df) in enumerate(tables.items())
    }


def read_signal(
    spark: SparkSession,
    store: str,
    kind: str,
    metric_type: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Read the table for a source kind: `trace`, `log`, `session`, or `metric` (which requires `metric_type`)."""
    table_by_kind = {
        "trace": "spans",
        "log": "log_records",
        "session": "sessions",
        "metric": METRIC_TABLES.get(metric_type),
    }
    name = table_by_kind.get(kind)
    if name is None:
        raise ValueError(
            f"no table holds the source kind {kind!r} with the metric type {metric_type!r}"
        )
    return read_table(spark, store, name, period)


def stream_table(
    spark: SparkSession, store: str, name: str, **options: str | int
) -> DataFrame:
    """Read a table as a stream of its existing files and any that are added later."""
    path = table_path(store, name)
    if is_file(spark, path):
        # The streaming file source only accepts a single file as a glob pattern, hence the braces.
        path = table_path(store, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**ALL_FILES_OPTIONS, **options)
        .parquet(path)
    )


def register_views(spark: SparkSession, store: str, period: Period = ALL_TIME) -> None:
    """Register each existing signal table in the store as a temporary view of the same name."""
    existing_tables = [
        name for name in SIGNAL_TABLES if exists(spark, table_path(store, name))
    ]
    for name, df in read_tables(spark, store, existing_tables, period).items():
        df.createOrReplaceTempView(name)


def create_store(spark: SparkSession, store: str) -> None:
    """Create directories for all signal tables and `rejected`, so that they can be read while still empty."""
    for name in (*SIGNAL_TABLES, "rejected"):
        make_directory(spark, table_path(store, name))


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Select, order and cast columns to match a table's schema, filling missing columns with null."""
    return rows.to(StructType.fromDDL(TABLE_SCHEMAS[name]))


def write_dated(rows: DataFrame, target: str) -> DataFrame:
    """Write signal rows to a new directory, partitioned by UTC date and sorted so that filters can skip row groups."""
    sort_columns = [
        name
        for name in ("metric_name", "service_name", "ts_ns")
        if name in rows.columns
    ]
    sorted_df = rows.withColumn(DATE_COLUMN, utc_date()).sortWithinPartitions(
        DATE_COLUMN, *sort_columns
    )
    return write_new(sorted_df, target, [DATE_COLUMN]).drop(DATE_COLUMN)


def append_load(rows: DataFrame, store: str, name: str, load_id: str) -> DataFrame:
    """Append rows to a table as one load, unless that load already exists, and return the load's stored rows."""
    rows = conform_to_schema(rows, name)
    target = load_path(store, name, load_id)
    if exists(rows.sparkSession, target):
        return read_parquet_like(rows, target).drop(DATE_COLUMN)
    # Without rebalancing, every input split would write a small file to every table and date partition.
    if name in SIGNAL_TABLES:
        return write_dated(
            rows.withColumn(DATE_COLUMN, utc_date()).hint(
                "rebalance", DATE_COLUMN, "service_name"
            ),
            target,
        )
    return write_new(rows.hint("rebalance"), target)


def append_loads(
    spark: SparkSession,
    tables: Iterable[tuple[str, DataFrame]],
    store: str,
    load_id: str,
) -> Tables:
    """Run `append_load` on several tables concurrently. Idempotent: a retry writes only the missing loads."""
    return run_concurrently(
        spark,
        ((name, partial(append_load, df, store, name, load_id)) for name, df in tables),
    )
