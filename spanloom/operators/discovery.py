"""Discover and profile the services, attributes and metrics in a store before building charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    asc_nulls_first,
    col,
    count_if,
    explode,
    expr,
    inline,
    levenshtein,
    lit,
    lower,
    map_keys,
    posexplode,
    struct,
    try_divide,
    when,
)

from spanloom.functions.attributes import explode_keys, sorted_entries
from spanloom.functions.fields import (
    Fields,
    aliased_columns,
    field,
    join_key,
    resolve_fields,
)
from spanloom.functions.numbers import is_plain_decimal
from spanloom.functions.predicates import equals
from spanloom.operators.aggregate import COUNT, Measure, aggregate
from spanloom.operators.combine import (
    Tables,
    union_with_source_label,
    create_keys_df,
    union_by_name,
)
from spanloom.operators.ranking import (
    ranking_order,
    top_k_rows_per_group,
    with_global_row_number,
)
from spanloom.operators.skew import LookupTable
from spanloom.schemas import METRIC_TABLES, RECORD_ATTRIBUTE_COLUMNS, WEB_SERVICE

_TIME_RANGE_MEASURES = {
    "first_ts": Measure("min", "ts"),
    "last_ts": Measure("max", "ts"),
}


def build_table_inventory(tables: Tables) -> DataFrame:
    """Return the row count, service count and time range of each table, including empty tables."""
    union_df = union_with_source_label(
        {name: df.select("service_name", "ts") for name, df in tables.items()},
        "table_name",
    )
    inventory_df = aggregate(
        union_by_name(
            [
                union_df,
                create_keys_df(union_df.sparkSession, "table_name", list(tables)),
            ]
        ),
        ["table_name"],
        row_count=Measure("count", where="ts IS NOT NULL"),
        services=Measure("count_distinct", "service_name"),
        **_TIME_RANGE_MEASURES,
    )
    return inventory_df.withColumn("loaded", col("row_count") > 0)


def get_attribute_keys(df: DataFrame, map_column: str) -> DataFrame:
    """Return the distinct keys of an attribute map as `attr_key`."""
    return df.select(explode_keys(map_column).alias("attr_key")).distinct()


def _build_catalog_entries(
    df: DataFrame, signal_type: str, is_web: Column
) -> DataFrame:
    """Build the span or log catalog sections in a single scan. Each row is counted once per section it belongs to."""
    names = array_prepend(map_keys(f"{signal_type}_attributes"), col("service_name"))
    exploded_df = df.select(
        is_web.alias("is_web"), posexplode(names).alias("position", "entry")
    )
    counts_df = exploded_df.groupBy(
        "is_web", (col("position") == 0).alias("is_service"), "entry"
    ).count()
    sections = expr(
        f"CASE WHEN is_service THEN array('{signal_type}_service') WHEN is_web THEN array('{signal_type}_key', 'web_key') "
        f"ELSE array('{signal_type}_key') END"
    )
    row_count = when(col("is_service"), col("count"))
    return counts_df.select(
        explode(sections).alias("section"), "entry", row_count.alias("row_count")
    )


def build_catalog(
    tables: Tables, max_keys: int, web_service: str = WEB_SERVICE
) -> DataFrame:
    """Build a ranked catalog with columns `section`, `place`, `entry` and `row_count` (services only).

    The sections list the services and first `max_keys` attribute keys for both spans and logs, all
    web log attribute keys, and the gauge and sum metric names.
    """
    metric_tables = {
        f"{metric_type}_metric": tables[METRIC_TABLES[metric_type]]
        for metric_type in ("gauge", "sum")
    }
    section_dfs = [
        _build_catalog_entries(tables["spans"], "span", lit(False)),
        _build_catalog_entries(
            tables["log_records"], "log", equals("service_name", web_service)
        ),
        union_with_source_label(metric_tables, "section").selectExpr(
            "section", "metric_name AS entry"
        ),
    ]
    entries_df = (
        union_by_name(section_dfs)
        .groupBy("section", "entry")
        .agg(F.sum("row_count").alias("row_count"))
    )
    ranked_df = with_global_row_number(
        entries_df, ranking_order("row_count", ["entry"]), by=["section"]
    )
    is_included = (col("place") <= max_keys) | ~col("section").isin(
        "span_key", "log_key"
    )
    return ranked_df.where(is_included).select(
        "section", col("place").cast("int"), "entry", "row_count"
    )


def _explode_record_attributes(tables: Tables, *columns: str) -> DataFrame:
    exploded_tables = {
        name: df.select(
            *columns,
            explode(RECORD_ATTRIBUTE_COLUMNS[name]).alias("attr_key", "attr_value"),
        )
        for name, df in tables.items()
    }
    return union_with_source_label(exploded_tables, "source_table")


def top_attribute_values(tables: Tables, k: int) -> DataFrame:
    """Return the `k` most frequent values of each record-level attribute in each table."""
    keys = ["source_table", "attr_key"]
    counts_df = aggregate(
        _explode_record_attributes(tables), [*keys, "attr_value"], row_count=COUNT
    )
    return top_k_rows_per_group(
        counts_df, keys, ranking_order("row_count", ["attr_value"]), k
    )


def _profile_values(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute row counts, cardinality and the share of numeric values per group.

    Pre-aggregating by value spreads hot keys across tasks and runs the numeric check once per distinct value.
    """
    row_count = col("count")
    has_value = col("attr_value").isNotNull()
    rows_with_key = F.sum(when(has_value, row_count).otherwise(0))
    numeric_rows = F.sum(when(is_plain_decimal("attr_value"), row_count).otherwise(0))
    return (
        entries_df.groupBy(*keys, "attr_value")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum(row_count).alias("rows_seen"),
            rows_with_key.alias("rows_with_key"),
            count_if(has_value).alias("distinct_values"),
            try_divide(numeric_rows, rows_with_key).alias("numeric_share"),
        )
    )


def _with_coverage(
    profile_df: DataFrame, keys: Sequence[str], total_column: str
) -> DataFrame:
    coverage = (col("rows_with_key") / col(total_column)).alias("coverage")
    return profile_df.select(
        *keys, "rows_with_key", coverage, "distinct_values", "numeric_share"
    )


def profile_attributes(tables: Tables) -> DataFrame:
    """Compute coverage, cardinality and the share of numeric values per table, service and attribute."""
    keys = ["source_table", "service_name", "attr_key"]
    service_key = join_key(["source_table", "service_name"])
    services_df = union_with_source_label(
        {name: df.select("service_name") for name, df in tables.items()}, "source_table"
    )
    totals_lookup = LookupTable(
        aggregate(services_df, {"service": service_key}, service_rows=COUNT),
        ["service"],
    )
    profile_df = _profile_values(
        _explode_record_attributes(tables, "service_name"), keys
    ).withColumn("service", service_key)
    return _with_coverage(totals_lookup.join_to(profile_df), keys, "service_rows")


def profile_fields(df: DataFrame, fields: Sequence[str], by: Fields = ()) -> DataFrame:
    """Compute the `profile_attributes` statistics for the given chart fields, including those absent from the data."""
    field_structs = [
        struct(
            lit(name).alias("field_name"),
            field(name).cast("string").alias("attr_value"),
        )
        for name in fields
    ]
    keys = [*resolve_fields(by), "field_name"]
    entries_df = df.select(*aliased_columns(by), inline(array(*field_structs)))
    return _with_coverage(_profile_values(entries_df, keys), keys, "rows_seen")


def attribute_cardinality(tables: Tables) -> DataFrame:
    """Estimate the number of distinct values per attribute. Only sketches are shuffled, not the raw values."""
    attribute_dfs = [
        df.select(
            lit(name).alias("source_table"),
            lit(map_column).alias("map_column"),
            explode(map_column).alias("attr_key", "attr_value"),
        )
        for name, df in tables.items()
        for map_column in ("resource_attributes", RECORD_ATTRIBUTE_COLUMNS[name])
    ]
    return aggregate(
        union_by_name(attribute_dfs),
        ["source_table", "map_column", "attr_key"],
        rows_with_key=COUNT,
        distinct_values=Measure("count_distinct", "attr_value", exact=False),
    )


def union_metrics(tables: Tables) -> DataFrame:
    """Union all metric tables in `tables`, adding a `metric_type` column."""
    tables_by_type = {
        metric_type: tables[name]
        for metric_type, name in METRIC_TABLES.items()
        if name in tables
    }
    return union_with_source_label(tables_by_type, "metric_type")


def build_metric_inventory(tables: Tables) -> DataFrame:
    """Return the point count, series count and time range of each metric."""
    series_key = struct(
        "service_name",
        sorted_entries("resource_attributes"),
        sorted_entries("point_attributes"),
    )
    return aggregate(
        union_metrics(tables),
        ["metric_type", "metric_name"],
        point_count=COUNT,
        series_count=Measure("count_distinct", series_key),
        **_TIME_RANGE_MEASURES,
    )


def get_distinct_services(tables: Tables) -> DataFrame:
    """Return the distinct `service_name` values across all tables."""
    return union_by_name(
        [df.select("service_name") for df in tables.values()]
    ).distinct()


def suggest_closest_names(
    known_df: DataFrame, column: str, search_terms: Sequence[str], k: int
) -> DataFrame:
    """For each search term missing from `known_df`, return the `k` closest known names by edit distance.

    The terms are embedded in the query plan as literals, so each distinct known name is scored
    within its partition and only each task's top `k` per term are shuffled.
    """
    terms = explode(lit(sorted(set(search_terms))).cast("array<string>")).alias(
        "requested"
    )
    candidates_df = known_df.select(col(column).alias("suggestion")).dropna().distinct()
    scored_df = candidates_df.select("suggestion", terms).withColumn(
        "distance",
        when(
            col("suggestion") != col("requested"),
            levenshtein(lower("suggestion"), lower("requested")),
        ),
    )
    # An exact match has a null distance, so it ranks first and marks its search term as found.
    top_matches_df = top_k_rows_per_group(
        scored_df, ["requested"], [asc_nulls_first("distance"), "suggestion"], k
    )
    is_found = expr("bool_or(distance IS NULL) OVER (PARTITION BY requested)")
    unmatched_df = top_matches_df.withColumn("is_found", is_found).where("NOT is_found")
    return unmatched_df.select("requested", "place", "suggestion", "distance")
