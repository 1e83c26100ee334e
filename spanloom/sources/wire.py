"""Serialize stored rows to OpenTelemetry (OTLP) JSON; the inverse of `otlp`.

Each record is serialized separately, and payloads are built by concatenating the JSON strings. Nulls are omitted,
64-bit integers are quoted, and non-finite numbers are written as the strings that the protocol defines for them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from spanloom.functions.attributes import constant_map, to_key_values
from spanloom.functions.fields import Field, aliased_columns
from spanloom.functions.times import to_nanos_string
from spanloom.operators.combine import Tables, union_by_name
from spanloom.operators.sizing import run_concurrently
from spanloom.operators.timeline import assign_ordered_chunks
from spanloom.schemas import METRIC_TABLES
from spanloom.sources.otlp import SPAN_KINDS, STATUS_CODES, WIRE_LAYOUTS

RECORDS_PER_PAYLOAD = 50

SIGNAL_BY_TABLE = {
    "spans": "traces",
    "log_records": "logs",
    **dict.fromkeys(METRIC_TABLES.values(), "metrics"),
}


def _named_struct(**members: Field) -> Column:
    return struct(*aliased_columns(members))


def _to_json_object(**members: Field) -> Column:
    return to_json(_named_struct(**members), {"ignoreNullFields": "true"})


def _cast_to_string(column: str, target_type: str = "string") -> Column:
    return col(column).cast(target_type)


def _enum_number(column: str, prefix: str, names: tuple[str, ...]) -> Column:
    """Map an enum name to its OTLP numeric value, or to 0 if the name is unknown."""
    return greatest(
        array_position(lit([prefix + name for name in names]), col(column)) - 1, lit(0)
    )


def _encode_span_record() -> Column:
    def encode_event(event: Column) -> Column:
        attributes = to_key_values(event["event_attributes"])
        return _named_struct(
            timeUnixNano=to_nanos_string(event["event_ts"]),
            name=event["event_name"],
            attributes=attributes,
        )

    return _to_json_object(
        traceId="trace_id",
        spanId="span_id",
        parentSpanId="parent_span_id",
        name="span_name",
        kind=_enum_number("span_kind", "SPAN_KIND_", SPAN_KINDS),
        startTimeUnixNano=_cast_to_string("ts_ns"),
        endTimeUnixNano=(col("ts_ns").cast("decimal(20,0)") + col("duration_ns")).cast(
            "string"
        ),
        status=_named_struct(
            code=_enum_number("status_code", "STATUS_CODE_", STATUS_CODES),
            message="status_message",
        ),
        attributes=to_key_values("span_attributes"),
        events=transform("span_events", encode_event),
    )


def encode_log_record(time_unix_nano: Column, **members: Field) -> Column:
    """Serialize a log row to JSON, given its timestamp as an epoch-nanosecond string and any extra JSON `members`."""
    return _to_json_object(
        timeUnixNano=time_unix_nano,
        **members,
        severityNumber="severity_number",
        severityText="severity_text",
        body=when(isnotnull("body"), _named_struct(stringValue="body")),
        attributes=to_key_values("log_attributes"),
    )


def _encode_metric_record(
    wire_type: str, metric_fields: dict[str, Field], **point_fields: Field
) -> Column:
    point = _named_struct(
        timeUnixNano=_cast_to_string("ts_ns"),
        attributes=to_key_values("point_attributes"),
        **point_fields,
    )
    data = {wire_type: _named_struct(**metric_fields, dataPoints=array(point))}
    return _to_json_object(
        name="metric_name", description="metric_description", unit="metric_unit", **data
    )


def _encode_record(table: str) -> Column:
    temporality = {"aggregationTemporality": "temporality"}
    observation_fields = {"count": _cast_to_string("obs_count"), "sum": "obs_sum"}
    match table:
        case "spans":
            return _encode_span_record()
        case "log_records":
            return encode_log_record(
                _cast_to_string("ts_ns"), traceId="trace_id", spanId="span_id"
            )
        case "metrics_gauge":
            return _encode_metric_record("gauge", {}, asDouble="metric_value")
        case "metrics_sum":
            return _encode_metric_record(
                "sum",
                temporality | {"isMonotonic": "is_monotonic"},
                asDouble="metric_value",
            )
        case "metrics_histogram":
            bucket_fields = {
                "explicitBounds": "explicit_bounds",
                "bucketCounts": _cast_to_string("bucket_counts", "array<string>"),
            }
            return _encode_metric_record(
                "histogram", temporality, **observation_fields, **bucket_fields
            )
        case "metrics_summary":
            quantiles = col("quantiles").cast(
                "array<struct<quantile double, value double>>"
            )
            return _encode_metric_record(
                "summary", {}, **observation_fields, quantileValues=quantiles
            )
    buckets_by_sign = {
        sign: _named_struct(
            offset=f"{sign}_offset",
            bucketCounts=_cast_to_string(f"{sign}_counts", "array<string>"),
        )
        for sign in ("positive", "negative")
    }
    bucket_fields = {
        "scale": "exp_scale",
        "zeroCount": _cast_to_string("zero_count"),
        **buckets_by_sign,
    }
    return _encode_metric_record(
        "exponentialHistogram", temporality, **observation_fields, **bucket_fields
    )


def build_entry_prefix(
    signal: str, resource: Field, scope_name: Field | None = None
) -> Column:
    """Build the JSON prefix that precedes the records of one resource and scope."""
    suffix, records_field, _ = WIRE_LAYOUTS[signal]
    scope_parts = (
        []
        if scope_name is None
        else [lit('"scope":'), _to_json_object(name=scope_name), lit(",")]
    )
    resource_parts = [
        lit('{"resource":'),
        _to_json_object(attributes=to_key_values(resource)),
        lit(f',"scope{suffix}":[{{'),
    ]
    return concat(*resource_parts, *scope_parts, lit(f'"{records_field}":['))


def build_resource_entry(prefix: Column, records: Column) -> Column:
    """Build a resource entry from the output of `build_entry_prefix` and comma-separated records."""
    return concat(prefix, records, lit("]}]}"))


def build_payload(signal: Column, entries: Column) -> Column:
    """Wrap comma-separated resource entries in a payload object."""
    suffix = constant_map({name: layout[0] for name, layout in WIRE_LAYOUTS.items()})[
        signal
    ]
    return concat(lit('{"resource'), suffix, lit('":['), entries, lit("]}"))


def concat_in_order(column: str) -> Column:
    """Aggregate a chunk's values of `column` into a comma-separated string, ordered by `place`."""
    return array_join(sort_array(collect_list(struct("place", column)))[column], ",")


def _encode_signal_payloads(
    signal: str, tables: Tables, size: int, row_id: Sequence[str]
) -> DataFrame:
    record_dfs = [
        df.select(
            lit(signal).alias("signal_name"),
            "ts_ns",
            *row_id,
            build_entry_prefix(
                signal, "resource_attributes", *{"scope_name"} & {*df.columns}
            ).alias("head"),
            _encode_record(name).alias("record"),
        )
        for name, df in tables.items()
        if SIGNAL_BY_TABLE[name] == signal
    ]
    chunk_keys = ["section", "signal_name", "chunk_no"]
    entries = (
        assign_ordered_chunks(
            union_by_name(record_dfs), "signal_name", ["ts_ns"], size, row_id
        )
        .groupBy(*chunk_keys, "head")
        .agg(
            collect_list("ts_ns").alias("times"),
            F.min("place").alias("place"),
            build_resource_entry(col("head"), concat_in_order("record")).alias("entry"),
        )
    )
    payloads = entries.groupBy(*chunk_keys).agg(
        F.sum(F.size("times")).cast("int").alias("record_count"),
        F.min(array_min("times")).alias("first_ns"),
        F.max(array_max("times")).alias("last_ns"),
        build_payload(col("signal_name"), concat_in_order("entry")).alias("payload"),
    )
    return payloads.drop("section")


def encode_payloads(
    tables: Tables, size: int = RECORDS_PER_PAYLOAD, row_id: Sequence[str] = ()
) -> DataFrame:
    """Encode each signal's rows, in timestamp order, as payloads of up to `size` records.

    Returns `signal_name`, `chunk_no`, `record_count`, `first_ns`, `last_ns` and `payload`. Within a payload, records
    with the same resource and scope are grouped into one entry. Passing `row_id` avoids materializing a copy of the
    input; see `assign_ordered_chunks`.
    """
    signals = dict.fromkeys(SIGNAL_BY_TABLE[name] for name in tables)
    jobs = [
        (signal, partial(_encode_signal_payloads, signal, tables, size, row_id))
        for signal in signals
    ]
    return union_by_name(
        list(run_concurrently(next(iter(tables.values())).sparkSession, jobs).values())
    )
