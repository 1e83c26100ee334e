WITH web AS (
    SELECT date_trunc('hour', ts) AS h, log_attributes['status'] AS status, log_attributes['remote_addr'] AS client,
        status[1] IN ('4', '5') AS is_error,
        CASE WHEN regexp_full_match(log_attributes['upstream_response_time'], {{plain_decimal}})
            THEN log_attributes['upstream_response_time']::DOUBLE
        END AS response
    FROM log_records
    WHERE service_name = 'nginx-demo'
)
SELECT 'requests' AS tile, NULL AS hour_start, NULL AS group_name, count(*)::DOUBLE AS figure FROM web
UNION ALL SELECT 'errors', NULL, NULL, count(*) FROM web WHERE is_error
UNION ALL SELECT 'avg_response', NULL, NULL, avg(response) FROM web
UNION ALL SELECT 'unique_clients', NULL, NULL, count(DISTINCT client) FROM web
UNION ALL SELECT 'hourly_requests', h, NULL, count(*) FROM web GROUP BY h
UNION ALL SELECT 'hourly_errors', h, NULL, count(*) FROM web WHERE is_error GROUP BY h
UNION ALL SELECT 'hourly_avg_response', h, NULL, avg(response) FROM web GROUP BY h
UNION ALL SELECT 'hourly_status', h, status, count(*) FROM web GROUP BY h, status
UNION ALL SELECT 'status_breakdown', NULL, status, count(*) FROM web GROUP BY status
