SELECT row_number() OVER (
        ORDER BY ts_ns DESC, service_name NULLS FIRST, severity_text, body NULLS FIRST
    )::INT AS place,
    ts, service_name, severity_text, body
FROM log_records
WHERE upper(severity_text) = 'ERROR'
QUALIFY place <= 200
