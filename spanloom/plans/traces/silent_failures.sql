SELECT trace_id, span_id, ts, service_name, span_name, status_message
FROM spans
WHERE status_code = 'STATUS_CODE_ERROR' AND trace_id NOT IN (
    SELECT trace_id FROM log_records WHERE upper(severity_text) = 'ERROR' AND trace_id <> ''
)
