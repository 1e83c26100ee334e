"""Sessionize user activity from spans."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    nullif,
    sort_array,
    try_subtract,
    when,
    zeroifnull,
)

from spanloom.functions.fields import Field, field
from spanloom.functions.numbers import floor_divide
from spanloom.functions.predicates import is_error_log, is_failed_span
from spanloom.functions.times import MINUTE, to_nanoseconds
from spanloom.operators.combine import union_with_source_label
from spanloom.operators.dedup import SPAN_KEY
from spanloom.operators.skew import join_with_aggregate

USER_ID_FIELD = "span_attributes.user.id"
SESSION_TIMEOUT = 30 * MINUTE


def _compute_session_starts(bucketed_df: DataFrame, gap_ns: int) -> DataFrame:
    """Return the session `start_ns` per user and time bucket. The window size is bounded by the time range."""
    time_bounds = F.min("first_ns").alias("first_ns"), F.max("last_ns").alias("last_ns")
    user_buckets_df = bucketed_df.groupBy("user_id", "cell").agg(*time_bounds)
    user_window = Window.partitionBy("user_id").orderBy("cell")
    is_same_session = (
        try_subtract("first_ns", lag("last_ns").over(user_window)) <= gap_ns
    )
    starts_df = user_buckets_df.withColumn(
        "opened_ns", when(is_same_session, None).otherwise(col("first_ns"))
    )
    return starts_df.select(
        "user_id", "cell", F.max("opened_ns").over(user_window).alias("start_ns")
    )


def _summarize_trace_errors(spans: DataFrame, logs: DataFrame) -> DataFrame:
    errors_by_kind = {
        "span": spans.where(is_failed_span()),
        "log": logs.where(is_error_log()),
    }
    errors_df = union_with_source_label(
        {kind: df.select("trace_id") for kind, df in errors_by_kind.items()}, "kind"
    )
    return errors_df.groupBy("trace_id").agg(
        bool_or(col("kind") == "span").alias("has_failed"),
        count_if(col("kind") == "log").alias("error_logs"),
    )


def sessionize_spans(
    spans: DataFrame,
    logs: DataFrame,
    user_field: Field = USER_ID_FIELD,
    gap: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Return one row per session: a user's deduplicated spans, each starting at most `gap` after the previous one.

    Each session lists its traces and counts their error logs and the traces with a failed span, regardless of the
    error's user or time. A `gap`-wide time bucket cannot contain two of a user's sessions, so only buckets are
    sorted, never individual spans.
    """
    if gap <= timedelta(0):
        raise ValueError(f"the idle gap must be positive, not {gap}")
    activity_df = (
        spans.select(field(user_field).alias("user_id"), *SPAN_KEY, "ts_ns")
        .where("user_id != ''")
        .distinct()
    )
    time_bucket = floor_divide(col("ts_ns"), to_nanoseconds(gap)).alias("cell")
    bucketed_df = activity_df.groupBy(
        "user_id", time_bucket, nullif("trace_id", lit("")).alias("trace_id")
    ).agg(
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
        count("*").alias("span_count"),
    )
    agg_exprs = [
        F.max("last_ns").alias("last_ns"),
        F.sum("span_count").alias("span_count"),
    ]
    sessionized_df = join_with_aggregate(
        bucketed_df,
        _compute_session_starts(bucketed_df, to_nanoseconds(gap)),
        ["user_id", "cell"],
    )
    traces_df = sessionized_df.groupBy("user_id", "start_ns", "trace_id").agg(
        *agg_exprs
    )
    return (
        join_with_aggregate(
            traces_df, _summarize_trace_errors(spans, logs), "trace_id", "left"
        )
        .groupBy("user_id", "start_ns")
        .agg(
            *agg_exprs,
            sort_array(collect_list("trace_id")).alias("trace_ids"),
            count_if("has_failed").alias("failed_traces"),
            zeroifnull(F.sum("error_logs")).alias("error_logs"),
        )
    )
