SELECT trace_id, span_id, parent_span_id, ts, service_name, span_name, duration_ns, status_code
FROM spans
WHERE trace_id <> '' AND trace_id IN (
    SELECT trace_id FROM log_records WHERE upper(severity_text) = 'ERROR' AND contains(body, 'connection refused')
)
