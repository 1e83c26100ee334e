SELECT date_trunc('hour', ts) AS hour_start, avg(duration_ns) AS avg_ns,
    quantile_cont(duration_ns, 0.5) AS p50_ns, quantile_cont(duration_ns, 0.9) AS p90_ns,
    quantile_cont(duration_ns, 0.99) AS p99_ns
FROM spans
WHERE service_name = 'frontend'
GROUP BY ALL
