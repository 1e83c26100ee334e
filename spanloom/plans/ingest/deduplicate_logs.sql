SELECT ts_ns, service_name, trace_id, span_id, severity_text, body, count(*) AS copies,
    min(received_at) AS first_received
FROM log_records
GROUP BY ts, ts_ns, service_name, trace_id, span_id, severity_text, severity_number, body, scope_name,
    list_sort(map_entries(log_attributes)), list_sort(map_entries(resource_attributes))
