WITH {{access_requests}}
SELECT ts, 'nginx-demo' AS service_name, trim(raw_line, {{white_space}}) AS body, NULL::VARCHAR AS severity_text,
    j ->> 'time_local' AS time_local, j ->> 'status' AS status, j ->> 'remote_addr' AS remote_addr,
    'nginx-demo' AS log_source,
    list_unique([k FOR k IN json_keys(j) IF (j ->> k) IS NOT NULL] || ['source'])::INT AS attribute_count
FROM requests
