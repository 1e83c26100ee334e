WITH events AS (
    SELECT service_name, 1 AS requests, (status_code = 'STATUS_CODE_ERROR')::INT AS failed_spans, 0 AS error_logs
    FROM spans
    UNION ALL SELECT service_name, 0, 0, coalesce(upper(severity_text) = 'ERROR', false)::INT FROM log_records
)
SELECT service_name, tile, NULL AS hour_start, sum(n)::DOUBLE AS figure
FROM events UNPIVOT (n FOR tile IN (requests, failed_spans, error_logs))
WHERE service_name IS NOT NULL
GROUP BY service_name, tile
UNION ALL
SELECT service_name, 'hourly_latency', date_trunc('hour', ts), avg(duration_ns)
FROM spans
WHERE service_name IS NOT NULL
GROUP BY ALL
