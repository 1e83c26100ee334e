"""Convert rows of the legacy table, which stored spans and logs together, to the current schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    lit,
    map_filter,
    map_zip_with,
    when,
)

from spanloom.functions.numbers import number_to_string
from spanloom.functions.predicates import equals, negate
from spanloom.functions.times import to_nanos


def _merged_attributes() -> Column:
    return map_zip_with(
        "string_attributes",
        "number_attributes",
        lambda _, text, number: coalesce(text, number_to_string(number)),
    )


def _convert_legacy_rows(
    legacy_df: DataFrame, row_type: str, columns: dict[str, Column]
) -> DataFrame:
    """Convert rows of `row_type`, filling in defaults for the IDs and arrival time that the legacy table lacks."""
    resource = create_map(lit("service.name"), "old_service")
    common_columns = {
        "ts_ns": to_nanos("ts"),
        "received_at": col("ts"),
        "trace_id": lit(""),
        "span_id": lit(""),
        "service_name": col("old_service"),
        "resource_attributes": map_filter(resource, lambda _, value: value.isNotNull()),
    }
    return legacy_df.where(equals("row_type", row_type)).withColumns(
        common_columns | columns
    )


def convert_legacy_spans(legacy_df: DataFrame) -> DataFrame:
    """Convert legacy span rows. Durations change from milliseconds to nanoseconds; out-of-range values become null."""
    duration_ns = col("duration_ms") * 1_000_000
    is_valid_duration = (duration_ns >= 0) & (duration_ns < 2.0**63)
    columns = {
        "span_name": coalesce("span_name", "old_body"),
        "duration_ns": when(is_valid_duration, F.round(duration_ns).cast("bigint")),
        "span_attributes": _merged_attributes(),
        "parent_span_id": lit(""),
        "span_kind": lit("SPAN_KIND_UNSPECIFIED"),
        "status_code": lit("STATUS_CODE_UNSET"),
        "span_events": array(),
    }
    return _convert_legacy_rows(legacy_df, "span", columns)


def convert_legacy_logs(legacy_df: DataFrame) -> DataFrame:
    """Convert legacy log rows. Severity text is not normalized."""
    columns = {
        "body": col("old_body"),
        "severity_number": lit(0),
        "log_attributes": _merged_attributes(),
    }
    return _convert_legacy_rows(legacy_df, "log", columns)


def get_unrecognized_legacy_rows(legacy_df: DataFrame) -> DataFrame:
    """Return the rows that are neither spans nor logs."""
    return legacy_df.where(negate(equals("row_type", "span", "log")))
