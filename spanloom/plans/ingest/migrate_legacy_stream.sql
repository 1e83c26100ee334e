SELECT CASE row_type WHEN 'span' THEN 'spans' ELSE 'log_records' END AS target_table, ts,
    old_service AS service_name,
    CASE WHEN row_type = 'span' THEN coalesce(span_name, old_body) END AS span_name,
    CASE WHEN row_type = 'span' AND duration_ms >= 0 THEN try_cast(round(duration_ms * 1e6) AS BIGINT) END
        AS duration_ns,
    CASE WHEN row_type = 'log' THEN severity_text END AS severity_text,
    CASE WHEN row_type = 'log' THEN old_body END AS body,
    list_unique(map_keys(string_attributes) || map_keys(number_attributes))::INT AS attribute_count,
    coalesce(
        string_attributes['http.status_code'],
        regexp_replace(number_attributes['http.status_code']::VARCHAR, '\.0$', '')
    ) AS http_status
FROM legacy_stream
WHERE row_type IN ('span', 'log')
