SELECT count(*) AS requests, avg(duration_ns) AS avg_ns, quantile_cont(duration_ns, 0.99) AS p99_ns,
    (SELECT count(*) FROM log_records WHERE upper(severity_text) = 'ERROR') AS error_logs
FROM spans
