"""Build the service call graph from parent-child span relationships."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanloom.functions.predicates import is_failed_span
from spanloom.operators.aggregate import COUNT, Measure, aggregate
from spanloom.operators.dedup import SPAN_KEY, deduplicate_spans
from spanloom.operators.sizing import materialize
from spanloom.operators.skew import LookupTable, Skew, salted_join
from spanloom.operators.traces import key_by_parent_id


def _get_cross_service_calls(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return spans whose parent belongs to another service, with `columns`, `caller` and `callee`."""
    deduplicated_df = deduplicate_spans(spans, columns)
    children_df = key_by_parent_id(deduplicated_df).withColumnRenamed(
        "service_name", "callee"
    )
    parents_df = deduplicated_df.select(*SPAN_KEY, col("service_name").alias("caller"))
    return salted_join(
        children_df, parents_df, Skew.of(key_by_parent_id(spans), SPAN_KEY)
    ).where("caller != callee")


def build_call_graph(spans: DataFrame) -> DataFrame:
    """Compute call counts, error counts and latency per `caller` and `callee`."""
    calls_df = _get_cross_service_calls(
        spans, ["ts_ns", "duration_ns", "parent_span_id", "service_name", "status_code"]
    )
    return aggregate(
        materialize(calls_df.select("caller", "callee", "duration_ns", "status_code")),
        ["caller", "callee"],
        calls=COUNT,
        errors=Measure("count", where=is_failed_span()),
        avg_ns=Measure("avg", "duration_ns"),
        p95_ns=Measure("quantile", "duration_ns", 0.95),
    )


def get_call_edges(spans: DataFrame) -> DataFrame:
    """Return the distinct (`caller`, `callee`) pairs."""
    return (
        _get_cross_service_calls(spans, ["ts_ns", "parent_span_id", "service_name"])
        .select("caller", "callee")
        .distinct()
    )


def compute_transitive_dependencies(edges: DataFrame) -> DataFrame:
    """Return every `dependency` of each `caller`, with the shortest path length in `hops`.

    Runs a breadth-first search from all services at once over the output of `get_call_edges`. Only unvisited
    pairs are expanded, so the search terminates even if the graph has cycles.
    """
    edge_lookup = LookupTable(
        edges.selectExpr("caller AS via", "callee AS dependency"), ["via"]
    )
    visited_df = frontier_df = edge_lookup.rows.selectExpr(
        "via AS caller", "dependency", "1 AS hops"
    )
    while True:
        next_hops_df = edge_lookup.join_to(
            frontier_df.selectExpr("caller", "dependency AS via", "hops + 1 AS hops")
        )
        reachable_df = (
            next_hops_df.where("caller != dependency")
            .select("caller", "dependency", "hops")
            .distinct()
        )
        frontier_df = materialize(
            reachable_df.join(visited_df, ["caller", "dependency"], "left_anti")
        )
        if frontier_df.isEmpty():
            return visited_df
        visited_df = visited_df.unionByName(frontier_df)
