SELECT trace_id, span_id, received_at, ts_ns, duration_ns, span_name, status_code,
    min(received_at) OVER (PARTITION BY trace_id, span_id) AS first_received
FROM spans
QUALIFY row_number() OVER (
    PARTITION BY trace_id, span_id
    ORDER BY received_at DESC, ts_ns DESC, duration_ns DESC, span_name DESC, status_code DESC
) = 1
