SELECT service_name, span_name, count(*) AS span_count, avg(duration_ns) AS avg_ns,
    quantile_cont(duration_ns, 0.95) AS p95_ns,
    row_number() OVER (ORDER BY p95_ns DESC, service_name NULLS LAST, span_name)::INT AS place
FROM spans
GROUP BY service_name, span_name
QUALIFY place <= 20
