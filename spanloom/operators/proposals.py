"""Generate a draft dashboard for a service by profiling its telemetry.

Every proposed series is backed by a row count, so none can be empty or reference a missing field.
The result matches the schema of the `saved_series` table and can be written to it directly.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from spanloom.functions.numbers import is_finite
from spanloom.functions.predicates import (
    Condition,
    condition,
    equals,
    is_error_log,
    is_failed_span,
)
from spanloom.operators.aggregate import COUNT, Measure, aggregate
from spanloom.operators.charts import kpi, top
from spanloom.operators.combine import Tables, union_with_source_label, union_by_name
from spanloom.operators.discovery import (
    profile_attributes,
    suggest_closest_names,
    get_distinct_services,
)
from spanloom.operators.ranking import ranking_order, top_k_rows, top_k_rows_per_group
from spanloom.operators.sizing import MaterializedTable
from spanloom.schemas import CUMULATIVE, DELTA

MAX_OPERATIONS = 5
MAX_ATTRIBUTES_PER_USE = 3
MAX_METRICS = 8
MAX_SERIES = 40

# Chart an attribute only if at least this fraction of rows has it. With up to `MAX_GROUPS` distinct values it is
# readable as a group-by key; above that, IDs get a distinct count and mostly numeric attributes are averaged.
MIN_COVERAGE = 0.05
MAX_GROUPS = 12
MIN_NUMERIC_SHARE = 0.8
_ID_KEY_PATTERN = r"(\A|[._])(id|addr|address)\z"

Filter = Sequence[Sequence[tuple[str, str, Column | str]]]
"""A filter in conjunctive normal form: an AND of clauses, each an OR of (field, operator, operand) terms."""

Section = tuple[DataFrame, Sequence[Column]]
"""A DataFrame of profiling results and the series definitions to generate from each of its rows."""


class UnknownServiceError(ValueError):
    """Raised when the requested service is not found in any table."""


def equality_filter(**operands: Column | str) -> Filter:
    """Build a filter that requires each field to equal its operand."""
    return [[(name, "equals", operand)] for name, operand in operands.items()]


FAILED_SPAN_FILTER = equality_filter(status_code="STATUS_CODE_ERROR")


def _build_filter_terms(where: Filter, first_clause: int) -> Column:
    terms = [
        struct(
            lit(clause_no).alias("clause_no"),
            lit(name).alias("field_name"),
            lit(operator).alias("test_op"),
            lit(operand).alias("operand"),
            lit(False).alias("negated"),
        )
        for clause_no, clause in enumerate(where, first_clause)
        for name, operator, operand in clause
    ]
    return array(*terms)


def definition(
    title: Column | str,
    shape: str,
    source: Column | str,
    fn: Column | str = "count",
    field: Column | str | None = None,
    level: float | None = None,
    metric: Column | None = None,
    group: Column | str | None = None,
    where: Filter = (),
    evidence: str = "rows",
) -> Column:
    """Build a series definition struct from literals or columns. `evidence` names its supporting row count column."""

    def to_string_column(value: Column | str | None) -> Column:
        return lit(value).cast("string")

    return struct(
        to_string_column(title).alias("tile_name"),
        to_string_column(shape).alias("series_type"),
        to_string_column(source).alias("source_table"),
        to_string_column(metric).alias("metric_name"),
        to_string_column(fn).alias("agg_fn"),
        to_string_column(field).alias("field_name"),
        lit(level).cast("double").alias("quantile_level"),
        array_compact(array(to_string_column(group))).alias("group_fields"),
        _build_filter_terms(where, first_clause=1).alias("filter_terms"),
        col(evidence).alias("evidence"),
    )


def _build_summary_section(tables: Tables) -> Section:
    counts_df = kpi(
        tables["spans"], rows=COUNT, failed=Measure("count", where=is_failed_span())
    )
    return counts_df, [
        definition("Requests", "number", "spans"),
        definition("Mean latency", "number", "spans", "avg", "duration_ns"),
        definition("Requests over time", "time", "spans"),
        definition(
            "Failed spans", "time", "spans", where=FAILED_SPAN_FILTER, evidence="failed"
        ),
        definition("Operations", "table", "spans", group="span_name"),
    ]


def _build_operations_section(tables: Tables) -> Section:
    span_name = col("span_name")
    title = concat(lit("p95 of "), span_name)
    operation_filter = equality_filter(span_name=span_name)
    latency_definition = definition(
        title, "time", "spans", "quantile", "duration_ns", 0.95, where=operation_filter
    )
    return top(tables["spans"], ["span_name"], MAX_OPERATIONS, rows=COUNT), [
        latency_definition
    ]


def _build_logs_section(tables: Tables) -> Section:
    counts_df = kpi(
        tables["log_records"], rows=COUNT, errors=Measure("count", where=is_error_log())
    )
    return counts_df, [
        definition("Logs by severity", "time", "log_records", group="severity_text"),
        definition(
            "Error logs",
            "number",
            "log_records",
            where=equality_filter(severity_text="error"),
            evidence="errors",
        ),
    ]


def attribute_section(tables: Tables, per_use: int = MAX_ATTRIBUTES_PER_USE) -> Section:
    """Propose charts for the most common attributes: grouped counts, distinct ID counts and means."""
    profile_df = profile_attributes(
        {name: tables[name] for name in ("spans", "log_records")}
    )
    key, fn = col("attr_key"), col("fn")
    inferred_fn = (
        when(col("distinct_values") <= MAX_GROUPS, "count")
        .when(key.rlike(_ID_KEY_PATTERN), "count_distinct")
        .when(col("numeric_share") >= MIN_NUMERIC_SHARE, "avg")
    )
    candidates_df = profile_df.where(
        (col("coverage") >= MIN_COVERAGE) & (col("distinct_values") > 1)
    )
    chartable_df = candidates_df.withColumns(
        {"fn": inferred_fn, "rows": col("rows_with_key")}
    ).dropna(subset="fn")
    top_attributes_df = top_k_rows_per_group(
        chartable_df,
        ["source_table", "fn"],
        ranking_order("rows", ["attr_key"]),
        per_use,
    )
    attribute_path = concat(
        when(equals("source_table", "spans"), "span_attributes.").otherwise(
            "log_attributes."
        ),
        key,
    )
    title = concat(
        when(fn == "count", "By ").when(fn == "avg", "Mean ").otherwise("Distinct "),
        key,
    )
    field = when(fn != "count", attribute_path)
    group = when(fn == "count", attribute_path)
    return top_attributes_df, [
        definition(title, "time", col("source_table"), fn, field, group=group)
    ]


def profile_metrics(tables: Tables, where: Condition | None = None) -> DataFrame:
    """Return each gauge and sum metric with its valid point count (`rows`) and a suitable aggregate (`fn`)."""
    points = union_with_source_label(
        {name: tables[name] for name in ("metrics_gauge", "metrics_sum")},
        "source_table",
    )
    profile_df = aggregate(
        points.where(is_finite("metric_value") & condition(where)),
        ["source_table", "metric_name"],
        rows=COUNT,
        deltas=Measure("count", where=col("temporality") == DELTA),
        totals=Measure(
            "count", where=(col("temporality") == CUMULATIVE) & col("is_monotonic")
        ),
    )
    # Use sum for deltas, max for cumulative counters, and avg for gauge-like metrics.
    return profile_df.withColumn(
        "fn",
        expr("CASE rows WHEN deltas THEN 'sum' WHEN totals THEN 'max' ELSE 'avg' END"),
    )


def _build_metrics_section(tables: Tables) -> Section:
    top_metrics_df = top_k_rows(
        profile_metrics(tables),
        ranking_order("rows", ["source_table", "metric_name"]),
        MAX_METRICS,
    )
    metric_name = col("metric_name")
    return top_metrics_df, [
        definition(
            metric_name,
            "time",
            col("source_table"),
            col("fn"),
            "metric_value",
            metric=metric_name,
        )
    ]


def build_draft_definitions(
    sections: Iterable[Section], dashboard_name: str
) -> DataFrame:
    """Return the definitions backed by at least one row, each with its `section` and its `position` within it."""
    section_dfs = [
        profile_df.select(
            lit(section_index).alias("section"),
            posexplode(array(*definitions)).alias("position", "draft"),
        )
        for section_index, (profile_df, definitions) in enumerate(sections)
    ]
    drafts_df = union_by_name(section_dfs).select(
        "section", "position", lit(dashboard_name).alias("dashboard_name"), "draft.*"
    )
    return drafts_df.where("evidence > 0")


def propose_series(tables: Tables, service: str) -> DataFrame:
    """Propose series definitions for a service's KPIs, top operations, logs, attributes and metrics.

    Raises `UnknownServiceError` with the closest matches if the tables contain services but not this one.
    """
    service_tables = {
        name: df.where(equals("service_name", service)) for name, df in tables.items()
    }
    sections = (
        build_section(service_tables)
        for build_section in (
            _build_summary_section,
            _build_operations_section,
            _build_logs_section,
            attribute_section,
            _build_metrics_section,
        )
    )
    terms = concat(
        _build_filter_terms(equality_filter(service_name=service), first_clause=0),
        "filter_terms",
    )
    drafts_df = build_draft_definitions(sections, f"{service} overview").withColumn(
        "filter_terms", terms
    )
    order = [
        "section",
        "position",
        *ranking_order("evidence", ["source_table", "tile_name"]),
    ]
    ranked_df = top_k_rows(drafts_df, order, MAX_SERIES).select(
        col("place").cast("bigint").alias("series_id"), "*"
    )
    proposals = MaterializedTable(
        ranked_df.drop("section", "position", "evidence", "place")
    )
    if not proposals.count:
        suggestions = (
            suggest_closest_names(
                get_distinct_services(tables), "service_name", [service], 3
            )
            .orderBy("place")
            .collect()
        )
        if suggestions:
            names = ", ".join(row.suggestion for row in suggestions)
            raise UnknownServiceError(
                f"no table has the service {service!r}; the closest are {names}"
            )
    return proposals.rows
