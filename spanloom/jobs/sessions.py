"""Build a store's sessions table from its spans and logs."""

from datetime import timedelta

from pyspark.sql import SparkSession

from spanloom.functions.fields import Field
from spanloom.functions.times import from_nanos
from spanloom.operators.sessions import SESSION_TIMEOUT, USER_ID_FIELD, sessionize_spans
from spanloom.schemas import EVENT_TABLES
from spanloom.sources.tables import (
    conform_to_schema,
    read_tables,
    table_path,
    write_dated,
)


def build_sessions(
    spark: SparkSession,
    store: str,
    target: str,
    user_field: Field = USER_ID_FIELD,
    gap: timedelta = SESSION_TIMEOUT,
) -> None:
    """Write a new `sessions` table to `target`, which may be the same as `store`. `ts` is the session start time."""
    sessions = sessionize_spans(
        *read_tables(spark, store, EVENT_TABLES).values(), user_field, gap
    )
    write_dated(
        conform_to_schema(
            sessions.withColumn("ts", from_nanos("start_ns")), "sessions"
        ),
        table_path(target, "sessions"),
    )
