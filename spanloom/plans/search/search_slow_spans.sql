SELECT trace_id, span_id, ts, service_name, span_name, duration_ns,
    span_attributes['http.method'] AS http_method, span_attributes['http.status_code'] AS http_status,
    resource_attributes['service.version'] AS service_version
FROM spans
WHERE starts_with(service_name, 'frontend-') AND duration_ns > 1000000 AND (
    (regexp_full_match(http_status, {{plain_decimal}}) AND try_cast(http_status AS DOUBLE) >= 400)
    OR http_method IS DISTINCT FROM 'GET'
)
