WITH own AS (SELECT *, date_trunc('hour', ts) AS h FROM spans WHERE service_name = 'frontend')
SELECT 'requests' AS tile, NULL AS hour_start, NULL AS group_name, count(*)::DOUBLE AS figure FROM own
UNION ALL SELECT 'avg_latency', NULL, NULL, avg(duration_ns) FROM own
UNION ALL SELECT 'p99_latency', NULL, NULL, quantile_cont(duration_ns, 0.99) FROM own
UNION ALL SELECT 'errors', NULL, NULL, count(*) FROM log_records
    WHERE service_name = 'frontend' AND upper(severity_text) = 'ERROR'
UNION ALL SELECT 'hourly_latency', h, span_name, avg(duration_ns) FROM own GROUP BY h, span_name
UNION ALL SELECT 'hourly_requests', h, span_name, count(*) FROM own GROUP BY h, span_name
UNION ALL SELECT 'operations', NULL, span_name, count(*) FROM own GROUP BY span_name
