"""Generate draft dashboards for an entire store: overview, errors and system resources."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, format_string, lit

from spanloom.functions.predicates import wildcard
from spanloom.functions.web import STATUS_FIELD
from spanloom.operators.aggregate import COUNT
from spanloom.operators.charts import top
from spanloom.operators.combine import Tables, union_by_name
from spanloom.operators.proposals import (
    FAILED_SPAN_FILTER,
    Section,
    attribute_section,
    definition,
    build_draft_definitions,
    equality_filter,
    profile_metrics,
)
from spanloom.operators.ranking import ranking_order, top_k_rows, with_global_row_number
from spanloom.operators.saved_series import audit_saved
from spanloom.operators.sizing import materialize

MAX_TOP_SERVICES = 3
MAX_TOP_METRICS = 2

_FAILED_LOG_FILTER = [
    [
        ("severity_text", "equals", "ERROR"),
        ("severity_text", "equals", "FATAL"),
        (STATUS_FIELD, "wildcard", "4*"),
        (STATUS_FIELD, "wildcard", "5*"),
    ]
]


def _default_findings(tables: Tables) -> DataFrame:
    """Return a placeholder row for series that apply to any store. The audit later drops series with no data."""
    return (
        tables["spans"]
        .sparkSession.range(0, 1, 1, numPartitions=1)
        .select(lit(1).alias("rows"))
    )


def _metric_definition(
    title_format: str, shape: str, agg_fn: str | None = None
) -> Column:
    metric_name = col("metric_name")
    source_table = col("source_table")
    return definition(
        format_string(title_format, metric_name),
        shape,
        source_table,
        agg_fn or col("fn"),
        "metric_value",
        metric=metric_name,
    )


def _top_metrics(metrics: DataFrame, k: int) -> DataFrame:
    return top_k_rows(
        metrics, ranking_order("rows", ["source_table", "metric_name"]), k
    )


def _build_overview_sections(tables: Tables) -> Iterator[Section]:
    yield _default_findings(tables), [
        definition("Requests", "number", "spans"),
        definition("Mean latency", "number", "spans", "avg", "duration_ns"),
        definition("Logs", "number", "log_records"),
        definition(
            "Services that log",
            "number",
            "log_records",
            "count_distinct",
            "service_name",
        ),
        definition("Requests over time", "time", "spans"),
        definition(
            "Latency over time", "time", "spans", "quantile", "duration_ns", 0.95
        ),
        definition("Logs over time", "time", "log_records"),
        definition(
            "Highest severity over time",
            "time",
            "log_records",
            "max",
            "severity_number",
        ),
        definition("Requests by service", "table", "spans", group="service_name"),
        definition("Logs by service", "table", "log_records", group="service_name"),
        definition("Logs by severity", "table", "log_records", group="severity_text"),
    ]
    top_services = top(
        tables["spans"].dropna(subset="service_name"),
        ["service_name"],
        MAX_TOP_SERVICES,
        rows=COUNT,
    )
    service_definition = partial(
        definition,
        shape="time",
        source="spans",
        where=equality_filter(service_name=col("service_name")),
    )
    yield top_services, [
        service_definition("Requests of the busiest services"),
        service_definition(
            "Latency of the busiest services", fn="avg", field="duration_ns"
        ),
    ]
    yield attribute_section(
        {name: df.withColumn("service_name", lit("")) for name, df in tables.items()}, 1
    )
    yield _top_metrics(profile_metrics(tables), MAX_TOP_METRICS), [
        _metric_definition("%s over time", "time")
    ]


def _build_error_sections(tables: Tables) -> Iterator[Section]:
    span_definition = partial(definition, source="spans", where=FAILED_SPAN_FILTER)
    log_definition = partial(definition, source="log_records", where=_FAILED_LOG_FILTER)
    yield _default_findings(tables), [
        span_definition("Failed spans", "number"),
        log_definition("Failure logs", "number"),
        span_definition("Failed spans over time", "time"),
        log_definition("Failure logs over time", "time"),
        span_definition("Failed spans by service", "time", group="service_name"),
        span_definition("Failing operations", "table", group="span_name"),
        log_definition("Failure logs by service", "table", group="service_name"),
    ]


def _build_system_sections(tables: Tables) -> Iterator[Section]:
    metrics = profile_metrics(tables, wildcard("metric_name", "system.*"))
    yield metrics, [
        _metric_definition("%s", "number"),
        _metric_definition("%s over time", "time"),
    ]
    yield _top_metrics(metrics, 1), [
        _metric_definition("Lowest %s", "number", "min"),
        _metric_definition("Lowest %s over time", "time", "min"),
    ]


TOPIC_BUILDERS = {
    "overview": _build_overview_sections,
    "errors": _build_error_sections,
    "system": _build_system_sections,
}


def propose_topics(tables: Tables, topics: Sequence[str] = ()) -> DataFrame:
    """Propose one dashboard per topic, as `topic` plus the `saved_series` columns. Defaults to the overview.

    Services, attributes and metrics are discovered from the data, and only series that pass `audit_saved` are kept.
    """
    if unknown := set(topics) - TOPIC_BUILDERS.keys():
        raise ValueError(
            f"unknown topics {', '.join(sorted(unknown))}; choose from {', '.join(TOPIC_BUILDERS)}"
        )
    draft_dfs = [
        build_draft_definitions(TOPIC_BUILDERS[topic](tables), f"Store {topic}").select(
            lit(topic).alias("topic"), "*"
        )
        for topic in dict.fromkeys(topics or ["overview"])
    ]
    order_cols = [
        "topic",
        "section",
        "position",
        desc("evidence"),
        "tile_name",
        "source_table",
        "filter_terms",
    ]
    numbered_df = with_global_row_number(union_by_name(draft_dfs), order_cols).drop(
        "section", "position", "evidence"
    )
    definition_cols = [
        name for name in numbered_df.columns if name not in ("topic", "place")
    ]
    candidates = materialize(
        numbered_df.select("topic", col("place").alias("series_id"), *definition_cols)
    )
    valid_series = audit_saved(candidates, tables).where("verdict = 'ok'")
    return candidates.join(valid_series, "series_id", "left_semi").select(
        *candidates.columns
    )
