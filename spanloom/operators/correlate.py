"""Correlate telemetry signals by span, by trace, or by service and time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanloom.functions.fields import Fields, resolve_fields
from spanloom.functions.predicates import Condition, condition, negate
from spanloom.operators.aggregate import Measure
from spanloom.operators.charts import BUCKET_COLUMN, time_series
from spanloom.operators.combine import full_outer_join_on_keys, union_by_name
from spanloom.operators.dedup import SPAN_KEY, deduplicate_spans
from spanloom.operators.skew import LookupTable, Skew, salted_join


def join_logs_to_spans(
    logs: DataFrame,
    spans: DataFrame,
    columns: Sequence[str] = ("duration_ns", "span_name", "status_code"),
    keep_unmatched: bool = True,
) -> DataFrame:
    """Enrich each log with `span_ts_ns` and the given `columns` from the span that emitted it.

    Spans are deduplicated first to prevent join fan-out. Logs missing a trace or span ID, often
    a third of the input, bypass the shuffle.
    """
    has_ids = (col("trace_id") != "") & (col("span_id") != "")
    logs_with_ids = logs.where(has_ids)
    unique_spans = deduplicate_spans(spans, ["ts_ns", *columns]).withColumnRenamed(
        "ts_ns", "span_ts_ns"
    )
    joined_df = salted_join(
        logs_with_ids,
        unique_spans,
        Skew.of(logs_with_ids, SPAN_KEY),
        "left" if keep_unmatched else "inner",
    )
    return (
        union_by_name([joined_df, logs.where(negate(has_ids))])
        if keep_unmatched
        else joined_df
    )


def filter_spans_by_trace_logs(
    spans: DataFrame, logs: DataFrame, where: Condition, present: bool = True
) -> DataFrame:
    """Return spans whose trace has a log matching `where`, or has no such log if `present` is False."""
    trace_ids_df = (
        logs.where(condition(where) & (col("trace_id") != ""))
        .select("trace_id")
        .distinct()
    )
    return LookupTable(trace_ids_df, ["trace_id"]).join_to(
        spans, "left_semi" if present else "left_anti"
    )


def align_signals(
    signals: Sequence[tuple[DataFrame, dict[str, Measure]]],
    bucket: timedelta,
    by: Fields = ("service_name",),
) -> DataFrame:
    """Full outer join the time series of several tables on group and time bucket.

    Each table is aggregated before the join. Missing counts are filled with 0; other measures stay null.
    """
    series_dfs = [time_series(df, bucket, by, **measures) for df, measures in signals]
    count_columns = [
        name
        for _, measures in signals
        for name in measures
        if measures[name].fn.startswith("count")
    ]
    return full_outer_join_on_keys(
        series_dfs, [*resolve_fields(by), BUCKET_COLUMN]
    ).fillna(0, count_columns)
