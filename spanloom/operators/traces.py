"""Trace-level summaries and span self time (time not covered by child spans)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)

from spanloom.functions.numbers import exact_sum
from spanloom.functions.predicates import is_failed_span
from spanloom.operators.combine import union_by_name
from spanloom.operators.dedup import SPAN_KEY, deduplicate_spans
from spanloom.operators.skew import Skew, look_back, salted_join

OPERATION_KEY = ["service_name", "span_name"]

_SPAN_TIMING_COLUMNS = ["ts_ns", "duration_ns", "parent_span_id", *OPERATION_KEY]
_SPAN_SUMMARY_COLUMNS = [*_SPAN_TIMING_COLUMNS, "status_code"]


def key_by_parent_id(spans: DataFrame) -> DataFrame:
    """Return spans that reference a parent other than themselves, with the parent's ID as `span_id`."""
    # A single negated predicate keeps the optimizer from inferring a filter on the parent IDs and pushing it to
    # the parent side of a join, so both sides still reuse one scan and one shuffle.
    children = spans.where(~col("parent_span_id").isin(lit(""), col("span_id")))
    return children.drop("span_id").withColumnRenamed("parent_span_id", "span_id")


def _end_ns() -> Column:
    """Return the span end time, capped at the maximum 64-bit value so that one bad duration cannot fail the job."""
    return coalesce(
        try_add("ts_ns", "duration_ns"), when(col("duration_ns") > 0, 2**63 - 1)
    )


def _trace_aggregates(service_count: Column, orphan_count: Column) -> list[Column]:
    """Build trace aggregates over one row per `span_id`. The caller supplies the two that depend on partitioning."""
    root = F.min(
        when(col("parent_span_id") == "", struct("ts_ns", "span_id", *OPERATION_KEY))
    )
    return [
        count("ts_ns").alias("span_count"),
        service_count.cast("bigint").alias("services"),
        count_if(is_failed_span()).alias("error_spans"),
        orphan_count.cast("bigint").alias("orphan_spans"),
        F.min("ts_ns").alias("start_ns"),
        (F.max(_end_ns()) - F.min("ts_ns")).alias("length_ns"),
        root["service_name"].alias("root_service"),
        root["span_name"].alias("root_name"),
    ]


def _count_missing(lookup_ids: Column, known_ids: Column) -> Column:
    """Count the `lookup_ids`, including duplicates, that are not in `known_ids`. Sorting avoids a search per ID."""

    def tag_ids(ids: Column, is_lookup: bool) -> Column:
        return transform(
            ids, lambda x: struct(x.alias("id"), lit(is_lookup).alias("is_wanted"))
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        last_known = when(entry["is_wanted"], acc["last_known"]).otherwise(entry["id"])
        is_missing = ~entry["id"].eqNullSafe(last_known)
        return struct(
            last_known.alias("last_known"),
            (acc["count"] + is_missing.cast("int")).alias("count"),
        )

    initial_state = struct(
        lit(None).cast("string").alias("last_known"), lit(0).alias("count")
    )
    final_state = aggregate(
        sort_array(concat(tag_ids(known_ids, False), tag_ids(lookup_ids, True))),
        initial_state,
        accumulate,
    )
    return when(
        size(array_except(lookup_ids, known_ids)) > 0, final_state["count"]
    ).otherwise(0)


def _summarize_regular_traces(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*SPAN_KEY).orderBy(*_SPAN_SUMMARY_COLUMNS)
    )
    unique_spans = (
        rows.dropna(subset=SPAN_KEY)
        .repartition("trace_id")
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    orphan_count = _count_missing(
        collect_list(nullif("parent_span_id", lit(""))), collect_list("span_id")
    )
    return unique_spans.groupBy("trace_id").agg(
        *_trace_aggregates(size(collect_set("service_name")), orphan_count)
    )


def _summarize_hot_traces(rows: DataFrame) -> DataFrame:
    # Explode each span into one row keyed by its own ID and one keyed by its parent's. Grouping by that ID
    # then finds the children of missing parents without a join.
    exploded_ids = posexplode(array("span_id", "parent_span_id")).alias(
        "as_child", "id"
    )
    exploded_df = (
        deduplicate_spans(rows, _SPAN_SUMMARY_COLUMNS)
        .select("*", exploded_ids)
        .where("as_child = 0 OR id != ''")
    )
    span_fields = when(col("as_child") == 0, struct(*_SPAN_SUMMARY_COLUMNS))
    per_id_df = (
        exploded_df.groupBy("trace_id", "id")
        .agg(F.sum("as_child").alias("children"), F.min(span_fields).alias("own"))
        .select("trace_id", col("id").alias("span_id"), "children", "own.*")
    )
    orphan_count = F.sum(when(col("ts_ns").isNull(), col("children")).otherwise(0))
    return per_id_df.groupBy("trace_id").agg(
        *_trace_aggregates(count_distinct("service_name"), orphan_count)
    )


def summarize_traces(spans: DataFrame) -> DataFrame:
    """Return one row per trace with its span, service, error and orphan counts, time range and earliest root.

    Regular traces are shuffled and sorted once, and are small enough to collect their IDs into arrays. Hot traces
    use partial aggregations that are partitioned by span.
    """
    return Skew.of(spans, ["trace_id"]).route(
        spans, _summarize_regular_traces, _summarize_hot_traces
    )


def self_time_by_operation(spans: DataFrame) -> DataFrame:
    """Return the span count, `total_ns` and `self_ns` (time not covered by any child) for each operation.

    Each child is trimmed to the interval that no earlier sibling covers. The intervals are then disjoint, so each
    can be clipped to its parent and summed independently, however many children the parent has.
    """
    skew = Skew.of(key_by_parent_id(spans), SPAN_KEY)
    timed_spans = deduplicate_spans(spans, _SPAN_TIMING_COLUMNS).withColumn(
        "end_ns", _end_ns()
    )
    child_intervals = look_back(
        key_by_parent_id(timed_spans), skew, "ts_ns", "end_ns"
    ).select(
        *SPAN_KEY,
        greatest("ts_ns", "earlier").alias("piece_start"),
        col("end_ns").alias("piece_end")
    )
    overlap_ns = greatest(
        least("piece_end", "end_ns") - greatest("piece_start", "ts_ns"), lit(0)
    )
    child_deductions = salted_join(child_intervals, timed_spans, skew).select(
        *OPERATION_KEY, (-overlap_ns).alias("own_ns")
    )
    durations = timed_spans.select(
        *OPERATION_KEY, "duration_ns", col("duration_ns").alias("own_ns")
    )
    return (
        union_by_name([durations, child_deductions])
        .groupBy(*OPERATION_KEY)
        .agg(
            count("duration_ns").alias("span_count"),
            exact_sum("duration_ns").alias("total_ns"),
            exact_sum("own_ns").alias("self_ns"),
        )
    )
