"""Explicit schemas for the raw inputs and stored tables. Schema inference is never used."""

_ATTRIBUTES_TYPE = "map<string,string>"

_POINT_SCHEMA = (
    "ts timestamp, ts_ns bigint, metric_name string, metric_description string, metric_unit string, "
    f"service_name string, point_attributes {_ATTRIBUTES_TYPE}, resource_attributes {_ATTRIBUTES_TYPE}"
)

_LINES_SCHEMA = (
    "line_id bigint, file_name string, received_at timestamp, raw_line string"
)

_LEGACY_SCHEMA = (
    "ts timestamp, row_type string, old_service string, span_name string, severity_text string, "
    f"old_body string, duration_ms double, string_attributes {_ATTRIBUTES_TYPE}, number_attributes map<string,double>"
)

TABLE_SCHEMAS = {
    "spans": (
        "trace_id string, span_id string, parent_span_id string, ts timestamp, ts_ns bigint, "
        "service_name string, span_name string, span_kind string, duration_ns bigint, "
        f"status_code string, status_message string, span_attributes {_ATTRIBUTES_TYPE}, "
        f"resource_attributes {_ATTRIBUTES_TYPE}, scope_name string, "
        f"span_events array<struct<event_ts timestamp, event_name string, event_attributes {_ATTRIBUTES_TYPE}>>, "
        "received_at timestamp"
    ),
    "log_records": (
        "ts timestamp, ts_ns bigint, trace_id string, span_id string, service_name string, "
        f"severity_text string, severity_number int, body string, log_attributes {_ATTRIBUTES_TYPE}, "
        f"resource_attributes {_ATTRIBUTES_TYPE}, scope_name string, received_at timestamp"
    ),
    "metrics_gauge": f"{_POINT_SCHEMA}, metric_value double, received_at timestamp",
    "metrics_sum": (
        f"{_POINT_SCHEMA}, metric_value double, temporality int, is_monotonic boolean, received_at timestamp"
    ),
    "metrics_histogram": (
        f"{_POINT_SCHEMA}, temporality int, obs_count bigint, obs_sum double, explicit_bounds array<double>, "
        "bucket_counts array<bigint>, received_at timestamp"
    ),
    "metrics_summary": (
        f"{_POINT_SCHEMA}, obs_count bigint, obs_sum double, "
        "quantiles array<struct<quantile_level double, quantile_value double>>, received_at timestamp"
    ),
    "metrics_exp_histogram": (
        f"{_POINT_SCHEMA}, temporality int, obs_count bigint, obs_sum double, exp_scale int, zero_count bigint, "
        "positive_offset int, positive_counts array<bigint>, negative_offset int, "
        "negative_counts array<bigint>, received_at timestamp"
    ),
    "sessions": (
        "user_id string, start_ns bigint, last_ns bigint, span_count bigint, trace_ids array<string>, "
        "failed_traces bigint, error_logs bigint, ts timestamp"
    ),
    "otlp_lines": _LINES_SCHEMA,
    "access_lines": _LINES_SCHEMA,
    "otlp_archives": "archive_id bigint, archive_name string, archive_bytes binary",
    "rejected": "file_name string, raw_line string, reason string, received_at timestamp",
    "legacy_stream": _LEGACY_SCHEMA,
    "legacy_set_aside": _LEGACY_SCHEMA,
    "saved_series": (
        "series_id bigint, dashboard_name string, tile_name string, series_type string, "
        "source_table string, metric_name string, agg_fn string, field_name string, quantile_level double, "
        "group_fields array<string>, filter_terms array<struct<clause_no int, field_name string, "
        "test_op string, operand string, negated boolean>>"
    ),
}

# Maps each metric type to its table.
METRIC_TABLES = {
    "gauge": "metrics_gauge",
    "sum": "metrics_sum",
    "histogram": "metrics_histogram",
    "summary": "metrics_summary",
    "exponential histogram": "metrics_exp_histogram",
}

RAW_TABLES = ("otlp_lines", "access_lines", "otlp_archives")
EVENT_TABLES = ("spans", "log_records")
SIGNAL_TABLES = (*EVENT_TABLES, *METRIC_TABLES.values())

# Tables that a chart series can aggregate directly, without preprocessing.
CHART_TABLES = (*EVENT_TABLES, "metrics_gauge", "metrics_sum")

# Maps each table to its column of record-level attributes, as opposed to resource attributes.
RECORD_ATTRIBUTE_COLUMNS = {
    "spans": "span_attributes",
    "log_records": "log_attributes",
    **dict.fromkeys(METRIC_TABLES.values(), "point_attributes"),
}

# Values of `temporality`: a delta point covers the interval since the previous point; a cumulative point is a running total.
DELTA = 1
CUMULATIVE = 2

# The service name under which web access logs are stored.
WEB_SERVICE = "nginx-demo"
