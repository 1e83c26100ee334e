WITH {{payload_records}}
SELECT line_id, make_timestamptz(ts_ns // 1000) AS ts, date_trunc('second', ts) AS ts_second, ts_ns,
    coalesce(r ->> 'traceId', '') AS trace_id, coalesce(r ->> 'spanId', '') AS span_id,
    upper(r ->> 'severityText') AS severity_text, coalesce((r ->> 'severityNumber')::INT, 0) AS severity_number,
    r ->> '$.body.stringValue' AS body_text, service_name, scope_name,
    list_unique(r ->> '$.attributes[*].key')::INT AS attribute_count
FROM raw_logs
