"""Flatten OpenTelemetry (OTLP) JSON payloads into table rows without a shuffle.

The input either has `signal_name` and `payload` columns or comes from `parse_payloads`; other columns pass through.
A payload that is not exactly one JSON object produces no rows.
Numbers are parsed as strings and cast afterwards, because producers may write 64-bit integers quoted or unquoted.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    nvl,
    struct,
    transform,
    try_subtract,
    upper,
    when,
)

from spanloom.functions.attributes import (
    LABEL_KINDS,
    VALUE_KINDS,
    from_key_values,
    labels,
    deduplicate_entries,
    value_kind,
    value_to_string,
)
from spanloom.functions.fields import aliased_columns, field
from spanloom.functions.json_text import is_blank, parse_object
from spanloom.functions.times import SECOND, bucket_start, from_nanos
from spanloom.sources.lines import syntax_error_reason

# OTLP enum names, ordered by their numeric values.
SPAN_KINDS = ("UNSPECIFIED", "INTERNAL", "SERVER", "CLIENT", "PRODUCER", "CONSUMER")
STATUS_CODES = ("UNSET", "OK", "ERROR")

_VALUE_SCHEMA = f"struct<{', '.join(f'{kind}Value string' for kind in VALUE_KINDS)}>"
_ATTRIBUTES_SCHEMA = f"attributes array<struct<key string, value {_VALUE_SCHEMA}>>"

_SPAN_SCHEMA = f"""
    traceId string, spanId string, parentSpanId string, name string, kind string,
    startTimeUnixNano string, endTimeUnixNano string, status struct<code string, message string>,
    {_ATTRIBUTES_SCHEMA}, events array<struct<timeUnixNano string, name string, {_ATTRIBUTES_SCHEMA}>>"""

_LOG_RECORD_SCHEMA = f"""
    timeUnixNano string, observedTimeUnixNano string, severityNumber string, severityText string,
    body {_VALUE_SCHEMA}, {_ATTRIBUTES_SCHEMA}, traceId string, spanId string"""

_BUCKETS_SCHEMA = "struct<offset string, bucketCounts array<string>>"

_POINT_FIELDS = {
    "gauge": "asDouble string, asInt string",
    "sum": "asDouble string, asInt string",
    "histogram": "count string, sum string, explicitBounds array<string>, bucketCounts array<string>",
    "summary": "count string, sum string, quantileValues array<struct<quantile string, value string>>",
    "exponentialHistogram": (
        f"count string, sum string, scale string, zeroCount string, positive {_BUCKETS_SCHEMA}, negative {_BUCKETS_SCHEMA}"
    ),
}

_METRIC_SCHEMA = "name string, description string, unit string, " + ", ".join(
    f"{wire_type} struct<aggregationTemporality string, isMonotonic string, "
    f"dataPoints array<struct<timeUnixNano string, {_ATTRIBUTES_SCHEMA}, {fields}>>>"
    for wire_type, fields in _POINT_FIELDS.items()
)

# Maps each signal to (suffix of its resource and scope field names, name of its records field, record schema).
WIRE_LAYOUTS = {
    "traces": ("Spans", "spans", _SPAN_SCHEMA),
    "logs": ("Logs", "logRecords", _LOG_RECORD_SCHEMA),
    "metrics": ("Metrics", "metrics", _METRIC_SCHEMA),
}


def _number_field(path: str, number_type: str) -> Column:
    """Cast a field to `number_type`, defaulting to 0 because producers omit zero values."""
    return expr(f"coalesce(try_cast({path} AS {number_type}), 0)")


def _number_array_field(path: str, number_type: str) -> Column:
    return expr(f"coalesce(try_cast({path} AS array<{number_type}>), array())")


def _string_field(path: str) -> Column:
    return expr(f"coalesce({path}, '')")


def _timestamp_field(path: str) -> Column:
    """Parse a field as epoch nanoseconds. OTLP encodes an unknown time as 0, which becomes null."""
    return expr(f"nullif(try_cast({path} AS bigint), 0)")


@cache
def _attributes(path: str) -> Column:
    """Convert an OTLP key-value list to a map.

    Cached, like `_labels_field`, because building the expression takes longer than flattening a small batch.
    """
    return from_key_values(col(path))


@cache
def _labels_field(path: str) -> Column:
    return labels(from_key_values(col(path), LABEL_KINDS, None))


def _enum_field(path: str, prefix: str, names: tuple[str, ...]) -> Column:
    full_names = [prefix + name for name in names]
    return coalesce(
        get(lit(full_names), _number_field(path, "int")), lit(full_names[0])
    )


@cache
def _parse_signal_payload(signal: str) -> Column:
    suffix, records_field, record_schema = WIRE_LAYOUTS[signal]
    scopes_schema = f"scope{suffix} array<struct<scope struct<name string>, {records_field} array<struct<{record_schema}>>>>"
    return parse_object(
        "payload",
        f"resource{suffix}",
        f"array<struct<resource struct<{_ATTRIBUTES_SCHEMA}>, {scopes_schema}>>",
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload once for reuse across tables, and add a rejection `reason` column.

    `reason` is `blank`, `bad_json`, `unknown_file`, or null if valid. Only rejected payloads keep their raw text.
    """
    signal = col("signal_name")
    parsed_columns = {name: f"parsed_{name}" for name in WIRE_LAYOUTS}
    parsed = payloads.withColumns(
        {
            column: when(signal == name, _parse_signal_payload(name))
            for name, column in parsed_columns.items()
        }
    )
    reason = (
        when(greatest(*[isnotnull(column) for column in parsed_columns.values()]), None)
        .when(signal.isNull(), nvl(syntax_error_reason("payload"), lit("unknown_file")))
        .when(is_blank("payload"), "blank")
        .otherwise("bad_json")
    )
    return parsed.withColumn("reason", reason).withColumn(
        "payload", when(isnotnull("reason"), col("payload"))
    )


def _explode_records(payloads: DataFrame, signal: str) -> DataFrame:
    """Explode a signal's payloads into one row per `record`, with resource and scope. Each resource is decoded once."""
    suffix, records_field, _ = WIRE_LAYOUTS[signal]
    parsed_payload = (
        col(f"parsed_{signal}")
        if f"parsed_{signal}" in payloads.columns
        else _parse_signal_payload(signal)
    )
    return (
        payloads.where(col("signal_name") == signal)
        .withColumn("_resource", explode(parsed_payload[f"resource{suffix}"]))
        .withColumns(
            {
                "resource_attributes": _attributes("_resource.resource.attributes"),
                "_scopes": col(f"_resource.scope{suffix}"),
            }
        )
        .withColumn("_scope", explode("_scopes"))
        .selectExpr(
            "*",
            "resource_attributes['service.name'] AS service_name",
            "_scope.scope.name AS scope_name",
        )
        .withColumn("record", explode(f"_scope.{records_field}"))
        .drop("signal_name", "payload", "_resource", "_scopes", "_scope")
    )


def _project_timestamped_rows(
    records: DataFrame, ts_ns: Column, columns: dict[str, Column]
) -> DataFrame:
    """Replace `record` with `ts_ns`, `ts` and `columns`, dropping records that have no timestamp."""
    timestamped = records.withColumn("ts_ns", ts_ns).where(col("ts_ns").isNotNull())
    return timestamped.select(
        "*", from_nanos("ts_ns").alias("ts"), *aliased_columns(columns)
    ).drop("record")


def span_rows(payloads: DataFrame) -> DataFrame:
    """Return rows for the `spans` table. The duration is 0 if the end time is missing or precedes the start time."""
    events = transform(
        "record.events",
        lambda event: struct(
            from_nanos(event["timeUnixNano"].try_cast("bigint")).alias("event_ts"),
            coalesce(event["name"], lit("")).alias("event_name"),
            from_key_values(event["attributes"]).alias("event_attributes"),
        ),
    )
    columns = {
        "trace_id": _string_field("record.traceId"),
        "span_id": _string_field("record.spanId"),
        "parent_span_id": _string_field("record.parentSpanId"),
        "span_name": _string_field("record.name"),
        "span_kind": _enum_field("record.kind", "SPAN_KIND_", SPAN_KINDS),
        "duration_ns": greatest(
            try_subtract(_timestamp_field("record.endTimeUnixNano"), "ts_ns"), lit(0)
        ),
        "status_code": _enum_field("record.status.code", "STATUS_CODE_", STATUS_CODES),
        "status_message": col("record.status.message"),
        "span_attributes": _attributes("record.attributes"),
        "span_events": coalesce(events, array()),
    }
    records = _explode_records(payloads, "traces")
    return _project_timestamped_rows(
        records, _timestamp_field("record.startTimeUnixNano"), columns
    )


def span_attribute_rows(payloads: DataFrame) -> DataFrame:
    """Return one row per span attribute, with its OTLP value type and its stored representation (`stored_text`)."""
    records = _explode_records(payloads, "traces")
    entries = inline(deduplicate_entries(col("record.attributes")))
    value = col("value")
    columns = {
        "attr_key": _string_field("key"),
        "value_kind": value_kind(value),
        "scalar_text": when(
            value_kind(value).isin(*LABEL_KINDS, "empty"), value_to_string(value)
        ),
        "number_value": value_to_string(value, ("int", "double"), None).try_cast(
            "double"
        ),
        "stored_text": value_to_string(value),
    }
    attributes = records.withColumn("span_id", _string_field("record.spanId")).select(
        "*", entries
    )
    return attributes.withColumns(columns).drop("record", "key", "value")


def log_rows(payloads: DataFrame) -> DataFrame:
    """Return rows for the `log_records` table, with uppercase severities and extra `ts_second` and `body_text` columns.

    `body` holds a structured body as JSON; `body_text` is set only for a plain string.
    """
    columns = {
        "trace_id": _string_field("record.traceId"),
        "span_id": _string_field("record.spanId"),
        "severity_text": upper("record.severityText"),
        "severity_number": _number_field("record.severityNumber", "int"),
        "body": value_to_string(col("record.body"), otherwise=None),
        "body_text": col("record.body.stringValue"),
        "log_attributes": _attributes("record.attributes"),
    }
    ts_ns = coalesce(
        _timestamp_field("record.timeUnixNano"),
        _timestamp_field("record.observedTimeUnixNano"),
    )
    records = _explode_records(payloads, "logs")
    return _project_timestamped_rows(records, ts_ns, columns).withColumn(
        "ts_second", bucket_start(SECOND)
    )


def metric_records(payloads: DataFrame) -> DataFrame:
    """Return one parsed row per metric in each payload, as shared input for the `*_rows` functions below."""
    return _explode_records(payloads, "metrics")


def _point_rows(
    metrics: DataFrame, data_field: Column | str, columns: dict[str, Column]
) -> DataFrame:
    """Explode `data_field` into one row per data point, with `labels` from its string, integer and boolean attributes."""
    metric_columns = {
        "metric_name": _string_field("record.name"),
        "metric_description": col("record.description"),
        "metric_unit": col("record.unit"),
    }
    points = metrics.withColumns(metric_columns).withColumn(
        "record", explode(field(data_field)["dataPoints"])
    )
    attribute_columns = {
        "point_attributes": _attributes("record.attributes"),
        "labels": _labels_field("record.attributes"),
    }
    return _project_timestamped_rows(
        points, _timestamp_field("record.timeUnixNano"), attribute_columns | columns
    )


def _with_temporality(metrics: DataFrame, data_field: str) -> DataFrame:
    temporality = _number_field(f"{data_field}.aggregationTemporality", "int")
    return metrics.withColumn(
        "temporality", when(col(data_field).isNotNull(), temporality)
    )


def _observation_columns() -> dict[str, Column]:
    return {
        "obs_count": _number_field("record.count", "bigint"),
        "obs_sum": col("record.sum").try_cast("double"),
    }


def number_rows(metrics: DataFrame) -> DataFrame:
    """Return rows for the `metrics_gauge` and `metrics_sum` tables, distinguished by `metric_type`."""
    typed_metrics = _with_temporality(metrics, "record.sum").selectExpr(
        "*",
        "if(record.sum IS NULL, 'gauge', 'sum') AS metric_type",
        "if(record.sum IS NULL, NULL, record.sum.isMonotonic <=> 'true') AS is_monotonic",
    )
    value = coalesce("record.asDouble", "record.asInt").try_cast("double")
    return _point_rows(
        typed_metrics, coalesce("record.sum", "record.gauge"), {"metric_value": value}
    )


def histogram_rows(metrics: DataFrame) -> DataFrame:
    """Return rows for the `metrics_histogram` table."""
    bucket_columns = {
        "explicit_bounds": _number_array_field("record.explicitBounds", "double"),
        "bucket_counts": _number_array_field("record.bucketCounts", "bigint"),
    }
    data_field = "record.histogram"
    return _point_rows(
        _with_temporality(metrics, data_field),
        data_field,
        _observation_columns() | bucket_columns,
    )


def summary_rows(metrics: DataFrame) -> DataFrame:
    """Return rows for the `metrics_summary` table."""

    def parse_quantile(entry: Column) -> Column:
        level, value = (
            coalesce(entry[name].try_cast("double"), lit(0.0))
            for name in ("quantile", "value")
        )
        return struct(level.alias("quantile_level"), value.alias("quantile_value"))

    columns = {
        "obs_sum": _number_field("record.sum", "double"),
        "quantiles": coalesce(
            transform("record.quantileValues", parse_quantile), array()
        ),
    }
    return _point_rows(metrics, "record.summary", _observation_columns() | columns)


def exp_histogram_rows(metrics: DataFrame) -> DataFrame:
    """Return rows for the `metrics_exp_histogram` table."""
    columns = {
        "exp_scale": _number_field("record.scale", "int"),
        "zero_count": _number_field("record.zeroCount", "bigint"),
    }
    for sign in ("positive", "negative"):
        columns[f"{sign}_offset"] = _number_field(f"record.{sign}.offset", "int")
        columns[f"{sign}_counts"] = _number_array_field(
            f"record.{sign}.bucketCounts", "bigint"
        )
    data_field = "record.exponentialHistogram"
    return _point_rows(
        _with_temporality(metrics, data_field),
        data_field,
        _observation_columns() | columns,
    )
