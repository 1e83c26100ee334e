"""Ancestor traversal of span trees, supporting arbitrary depth and cycles.

A traversal starts at a span and follows parent links until the parent is missing or has already been visited.
Nearly all traces are small, so they are shuffled once and traversed within a task. Traces too large for one task
use join-based pointer jumping, which takes log2(depth) passes over only those traces.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from spanloom.functions.predicates import is_failed_span
from spanloom.operators.combine import union_by_name
from spanloom.operators.dedup import SPAN_KEY, deduplicate_spans
from spanloom.operators.sizing import materialize
from spanloom.operators.skew import LookupTable, Skew, salted_join
from spanloom.session import get_max_task_rows

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRAVERSAL_COLUMNS = {
    "trace_id": "string",
    "span_id": "string",
    "service_name": "string",
    "hops": "bigint",
    "end_span_id": "string",
    "end_service": "string",
    "met_cycle": "boolean",
}


def _find_parent_indices(spans: pa.RecordBatch) -> np.ndarray:
    """Return the row index of each span's parent, or -1 if there is none."""
    span_ids = spans["span_id"]
    parent_ids = spans["parent_span_id"]
    id_codes = (
        pa.concat_arrays([span_ids, parent_ids]).dictionary_encode().indices.to_numpy()
    )
    trace_codes = (
        spans["trace_id"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    span_keys, parent_keys = id_codes.reshape(2, -1) + trace_codes * len(id_codes)
    parent_indices = pc.index_in(pa.array(parent_keys), value_set=pa.array(span_keys))
    return (
        pc.if_else(pc.equal(parent_ids, ""), -1, parent_indices)
        .fill_null(-1)
        .to_numpy()
    )


def _traverse_complete_traces(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Traverse ancestors with roots and orphans as self-loops, so every traversal ends with one loop of a cycle."""
    parent_indices = _find_parent_indices(spans)
    row_indices = np.arange(len(spans))
    next_indices = np.where(parent_indices < 0, row_indices, parent_indices)
    doubling_rounds = range(len(spans).bit_length())

    ancestors, cycle_ids = next_indices, row_indices
    for _ in doubling_rounds:
        ancestors, cycle_ids = ancestors[ancestors], np.minimum(
            cycle_ids, cycle_ids[ancestors]
        )
    on_cycle = np.bincount(ancestors, minlength=len(spans)) > 0
    cycle_lengths = np.bincount(cycle_ids[on_cycle], minlength=len(spans))[cycle_ids]
    cycle_predecessors = np.zeros_like(row_indices)
    cycle_predecessors[next_indices[on_cycle]] = row_indices[on_cycle]

    entry_indices = np.where(on_cycle, row_indices, next_indices)
    hops = np.where(on_cycle, 0, 1)
    for _ in doubling_rounds:
        entry_indices, hops = entry_indices[entry_indices], hops + hops[entry_indices]

    span_ids = spans["span_id"]
    services = spans["service_name"]
    end_indices = cycle_predecessors[entry_indices]
    result_cols = [
        hops + cycle_lengths[entry_indices] - 1,
        span_ids.take(end_indices),
        services.take(end_indices),
        parent_indices[entry_indices] >= 0,
    ]
    return pa.record_batch(
        [spans["trace_id"], span_ids, services, *result_cols],
        names=list(_TRAVERSAL_COLUMNS),
    )


def _traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Traverse batches sorted by trace, buffering the last trace of each batch until it is complete."""
    buffered = []
    for batch in filter(len, batches):
        spans = pa.concat_batches([*buffered, batch])
        last_trace_start = spans["trace_id"].index(spans["trace_id"][-1]).as_py()
        buffered = [spans.slice(last_trace_start)]
        if last_trace_start:
            yield _traverse_complete_traces(spans.slice(0, last_trace_start))
    yield from map(_traverse_complete_traces, buffered)


def _traverse_with_arrow(spans: DataFrame) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _TRAVERSAL_COLUMNS.items()
    )
    return (
        spans.repartition("trace_id")
        .sortWithinPartitions("trace_id")
        .mapInArrow(_traverse_batches, schema)
    )


def _join_pointer_target(
    df: DataFrame, pointer_col: str, targets_df: DataFrame
) -> DataFrame:
    """Add a `target` struct with the `targets_df` row that `pointer_col` references in the same trace, if any."""
    lookup_df = targets_df.select(
        "trace_id", col("span_id").alias(pointer_col), struct("*").alias("target")
    )
    return salted_join(df, lookup_df, Skew.of(df, ["trace_id", pointer_col]), "left")


def _run_pointer_jumping(traversals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeatedly extend each traversal with that of its next span, and return the finished and pending traversals.

    If a pass finishes none, every pending traversal leads to another pending one, so all of them lead to cycles.
    """
    traversals = materialize(traversals)
    finished = traversals.where("next_id IS NULL")
    pending = traversals.where("next_id IS NOT NULL")
    prev_pending_count = None
    pending_count = pending.count()
    while pending_count not in (0, prev_pending_count):
        extended = _join_pointer_target(
            pending, "next_id", union_by_name([finished, pending])
        ).selectExpr(
            *SPAN_KEY,
            "service_name",
            "hops + coalesce(target.hops + 1, 0) AS hops",
            "nvl2(target, target.end_span_id, end_span_id) AS end_span_id",
            "nvl2(target, target.end_service, end_service) AS end_service",
            "target.next_id AS next_id",
        )
        extended = materialize(extended)
        finished = union_by_name([finished, extended.where("next_id IS NULL")])
        pending = extended.where("next_id IS NOT NULL")
        prev_pending_count = pending_count
        pending_count = pending.count()
    return finished, pending


def _init_traversals(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        *SPAN_KEY,
        "service_name",
        "0L AS hops",
        "span_id AS end_span_id",
        "service_name AS end_service",
        "nullif(parent_span_id, '') AS next_id",
    )


def _find_cycle_members(cyclic_spans: DataFrame) -> DataFrame:
    """Given spans that all lead to cycles, return those on a cycle, with its minimum span ID as `cycle_id`.

    Each pass doubles the jump length and keeps only spans that are the target of a jump. Once the length reaches
    the number of remaining spans, every target is on a cycle and every jump has covered its entire cycle.
    """
    jumps = cyclic_spans.selectExpr(
        *SPAN_KEY, "parent_span_id AS far_id", "span_id AS cycle_id"
    )
    jump_length = 1
    while True:
        target_keys = jumps.selectExpr("trace_id", "far_id AS span_id").distinct()
        reachable = jumps.join(target_keys, SPAN_KEY, "left_semi")
        if jump_length >= jumps.count():
            return cyclic_spans.join(reachable.drop("far_id"), SPAN_KEY)
        doubled_jumps = _join_pointer_target(reachable, "far_id", jumps).selectExpr(
            *SPAN_KEY,
            "target.far_id AS far_id",
            "least(cycle_id, target.cycle_id) AS cycle_id",
        )
        jumps = materialize(doubled_jumps)
        jump_length = 2 * jump_length


def _resolve_cycle_traversals(members: DataFrame) -> DataFrame:
    """Return the finished traversal of each cycle member: one loop of the cycle, ending at the member's child."""
    cycle_lengths = members.groupBy(
        "trace_id", col("cycle_id").alias("span_id")
    ).count()
    endpoints = _join_pointer_target(members, "cycle_id", cycle_lengths).selectExpr(
        "trace_id",
        "parent_span_id AS span_id",
        "target.count - 1 AS hops",
        "span_id AS end_span_id",
        "service_name AS end_service",
    )
    return members.select(*SPAN_KEY, "service_name").join(endpoints, SPAN_KEY)


def _traverse_with_joins(spans: DataFrame, through_cycles: bool) -> DataFrame:
    acyclic, cyclic = _run_pointer_jumping(_init_traversals(spans))
    if through_cycles and not cyclic.isEmpty():
        cyclic_spans = materialize(spans.join(cyclic, SPAN_KEY, "left_semi"))
        members = materialize(_find_cycle_members(cyclic_spans))
        non_member_traversals = _init_traversals(
            cyclic_spans.join(members, SPAN_KEY, "left_anti")
        )
        cyclic, _ = _run_pointer_jumping(
            union_by_name([non_member_traversals, _resolve_cycle_traversals(members)])
        )
    flagged_dfs = [
        acyclic.withColumn("met_cycle", lit(False)),
        cyclic.withColumn("met_cycle", lit(True)),
    ]
    return union_by_name(flagged_dfs).select(*_TRAVERSAL_COLUMNS)


def _traverse_ancestors(
    spans: DataFrame, sizing_df: DataFrame, through_cycles: bool
) -> DataFrame:
    """Traverse the ancestors of `spans`, which must be unique by ID. `sizing_df` bounds their row count per trace.

    Without `through_cycles`, a traversal flagged `met_cycle` has no reliable hop count or end span.
    """
    edges = spans.select(*SPAN_KEY, "parent_span_id", "service_name")
    trace_sizes = sizing_df.groupBy("trace_id").count()
    oversized_traces = LookupTable(
        trace_sizes.where(col("count") > get_max_task_rows(spans.sparkSession)),
        ["trace_id"],
    )
    if not oversized_traces.count:
        return _traverse_with_arrow(edges)
    regular_edges = oversized_traces.join_to(edges, "left_anti")
    oversized_edges = oversized_traces.join_to(edges, "left_semi")
    return union_by_name(
        [
            _traverse_with_arrow(regular_edges),
            _traverse_with_joins(oversized_edges, through_cycles),
        ]
    )


def compute_span_depths(spans: DataFrame) -> DataFrame:
    """Return each span's `depth` below its topmost ancestor (a root or an orphan), or null on or below a cycle."""
    unique_spans = deduplicate_spans(spans, ["ts_ns", "parent_span_id", "service_name"])
    return _traverse_ancestors(unique_spans, spans, through_cycles=False).selectExpr(
        *SPAN_KEY,
        "int(if(met_cycle, NULL, hops)) AS depth",
        "if(met_cycle, NULL, end_span_id) AS top_span_id",
        "if(met_cycle, NULL, end_service) AS top_service",
    )


def find_failure_origins(spans: DataFrame) -> DataFrame:
    """Return each failed span that has no failed child, and how far its failure propagated up the call chain."""
    unique_spans = deduplicate_spans(
        spans, ["ts_ns", "parent_span_id", "service_name", "status_code"]
    )
    failed_spans = materialize(
        unique_spans.where(is_failed_span()).drop("ts_ns", "status_code")
    )
    parent_keys = failed_spans.where("parent_span_id != ''").selectExpr(
        "trace_id", "parent_span_id AS span_id"
    )
    origins = _traverse_ancestors(failed_spans, failed_spans, through_cycles=True).join(
        parent_keys.distinct(), SPAN_KEY, "left_anti"
    )
    return origins.selectExpr(
        *SPAN_KEY,
        "service_name",
        "int(hops) AS hops",
        "end_span_id AS surfaced_span_id",
        "end_service AS surfaced_service",
    )
