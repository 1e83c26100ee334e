WITH {{access_requests}}
SELECT line_id, ts, epoch_us(ts) * 1000 AS ts_ns, 'nginx-demo' AS service_name, 'INFO' AS severity_text,
    9 AS severity_number,
    array_to_string([coalesce(j ->> k, '-') FOR k IN ['request', 'status', 'body_bytes_sent']], ' ') AS body,
    array_to_string([
        k || '=' || CASE WHEN k = 'source' THEN 'nginx-demo' ELSE j ->> k END
        FOR k IN list_sort(list_distinct(json_keys(j) || ['source'])) IF k <> 'time_local'
    ], ',') AS labels
FROM requests
