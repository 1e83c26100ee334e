SELECT ts, service_name, severity_text, trace_id, body, log_attributes['exception.message'] AS exception_message
FROM log_records
WHERE ts >= TIMESTAMPTZ '2025-06-03 06:00:00+00' AND ts < TIMESTAMPTZ '2025-06-04 18:00:00+00'
    AND contains(body, 'connection refused')
    AND upper(severity_text) IS DISTINCT FROM 'DEBUG'
    AND resource_attributes['deployment.environment'] IS DISTINCT FROM 'canary'
