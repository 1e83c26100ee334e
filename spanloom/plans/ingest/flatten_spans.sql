WITH {{payload_records}}
SELECT line_id, coalesce(r ->> 'traceId', '') AS trace_id, coalesce(r ->> 'spanId', '') AS span_id,
    coalesce(r ->> 'parentSpanId', '') AS parent_span_id, coalesce(r ->> 'name', '') AS span_name,
    make_timestamptz(ts_ns // 1000) AS ts, ts_ns,
    greatest((r ->> 'endTimeUnixNano')::BIGINT - ts_ns, 0) AS duration_ns,
    'SPAN_KIND_' || CASE r ->> 'kind'
        WHEN '1' THEN 'INTERNAL' WHEN '2' THEN 'SERVER' WHEN '3' THEN 'CLIENT'
        WHEN '4' THEN 'PRODUCER' WHEN '5' THEN 'CONSUMER' ELSE 'UNSPECIFIED'
    END AS span_kind,
    'STATUS_CODE_' || CASE r ->> '$.status.code' WHEN '1' THEN 'OK' WHEN '2' THEN 'ERROR' ELSE 'UNSET' END
        AS status_code,
    r ->> '$.status.message' AS status_message, service_name, scope_name,
    list_unique(r ->> '$.attributes[*].key')::INT AS attribute_count,
    len(json_extract(r, '$.events[*]'))::INT AS event_count
FROM raw_spans
