"""Parse JSON Lines web access logs into log records and encode them as OTLP log payloads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    try_multiply,
    unix_micros,
    when,
)

from spanloom.functions.attributes import constant_map, with_entries
from spanloom.functions.json_text import is_blank, parse_string_map, strip_whitespace
from spanloom.functions.times import to_nanos_string, to_nanos
from spanloom.functions.web import ACCESS_TIME_FORMAT, parse_access_time
from spanloom.operators.sizing import with_column_evaluated_once
from spanloom.operators.timeline import assign_ordered_chunks
from spanloom.schemas import WEB_SERVICE
from spanloom.sources.wire import (
    RECORDS_PER_PAYLOAD,
    build_entry_prefix,
    concat_in_order,
    encode_log_record,
    build_payload,
    build_resource_entry,
)

# The timestamp key, the keys that form a compact log body, and the severity assigned to compact logs.
TIME_KEY = "time_local"
BODY_KEYS = ("request", "status", "body_bytes_sent")
SEVERITY_TEXT, SEVERITY_NUMBER = "INFO", 9


def parse_access_lines(
    lines: DataFrame, time_key: str = TIME_KEY, time_format: str = ACCESS_TIME_FORMAT
) -> DataFrame:
    """Parse each line, adding its fields as `log_attributes`, its timestamp as `ts`, and a rejection `reason`.

    `reason` is blank, bad_json, no_time or bad_time, or null for a valid line. Invalid lines are kept and never raise.
    """
    parsed = with_column_evaluated_once(
        lines, "log_attributes", parse_string_map("raw_line")
    )
    attributes = col("log_attributes")
    reason = (
        when(
            attributes.isNull(),
            when(is_blank("raw_line"), "blank").otherwise("bad_json"),
        )
        .when(attributes[time_key].isNull(), "no_time")
        .when(col("ts").isNull(), "bad_time")
    )
    return with_column_evaluated_once(
        parsed, "ts", parse_access_time(attributes[time_key], time_format)
    ).withColumn("reason", reason)


def _to_log_records(
    parsed: DataFrame, resource: Mapping[str, str], columns: Mapping[str, Column]
) -> DataFrame:
    common_columns = {
        "ts_ns": to_nanos("ts"),
        "trace_id": lit(""),
        "span_id": lit(""),
        "service_name": lit(resource.get("service.name")).cast("string"),
        "resource_attributes": constant_map(resource),
    }
    return (
        parsed.where(col("reason").isNull())
        .withColumns({**common_columns, **columns})
        .drop("reason", "raw_line")
    )


def to_compact_logs(parsed: DataFrame, service: str = WEB_SERVICE) -> DataFrame:
    """Convert valid lines to INFO logs whose body is the request, status and size, with `-` for missing values."""
    body_parts = [coalesce(col("log_attributes")[key], lit("-")) for key in BODY_KEYS]
    columns = {
        "severity_text": lit(SEVERITY_TEXT),
        "severity_number": lit(SEVERITY_NUMBER),
        "body": concat_ws(" ", *body_parts),
        "log_attributes": with_entries(
            "log_attributes", {"source": service}, without=(TIME_KEY,)
        ),
    }
    return _to_log_records(parsed, {"service.name": service}, columns)


def to_enriched_logs(
    parsed: DataFrame, resource: Mapping[str, str], attributes: Mapping[str, str]
) -> DataFrame:
    """Convert valid lines to collector-style logs: the raw line as body, all fields plus `attributes`, and no severity."""
    columns = {
        "severity_text": lit(None).cast("string"),
        "severity_number": lit(0),
        "body": strip_whitespace("raw_line"),
        "log_attributes": with_entries("log_attributes", attributes),
    }
    return _to_log_records(parsed, resource, columns)


def build_log_payloads(
    logs: DataFrame, service: str = WEB_SERVICE, size: int = RECORDS_PER_PAYLOAD
) -> DataFrame:
    """Batch one service's logs into OTLP payloads of up to `size` records, ordered by timestamp and then `line_id`."""
    time_unix_nano = to_nanos_string("ts")
    records = logs.select(
        lit("logs").alias("signal_name"),
        unix_micros("ts").alias("instant"),
        "line_id",
        encode_log_record(time_unix_nano, observedTimeUnixNano=time_unix_nano).alias(
            "record"
        ),
    )
    resource_entry = build_resource_entry(
        build_entry_prefix("logs", constant_map({"service.name": service})),
        concat_in_order("record"),
    )
    return (
        assign_ordered_chunks(records, "signal_name", ["instant", "line_id"], size)
        .groupBy("section", "chunk_no")
        .agg(
            count("*").cast("int").alias("record_count"),
            try_multiply(F.min("instant"), lit(1000)).alias("first_ns"),
            min_by("line_id", "place").alias("first_line_id"),
            max_by("line_id", "place").alias("last_line_id"),
            build_payload(lit("logs"), resource_entry).alias("payload"),
        )
        .drop("section")
    )
