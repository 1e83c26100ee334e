SELECT service_name, count(*) AS span_count,
    floor(avg(duration_ns) / 1e4 + 0.5) / 100 AS avg_latency_ms,
    floor(quantile_cont(duration_ns, 0.95) / 1e4 + 0.5) / 100 AS p95_latency_ms,
    row_number() OVER (ORDER BY count(*) DESC, service_name NULLS LAST)::INT AS place
FROM spans
GROUP BY service_name
