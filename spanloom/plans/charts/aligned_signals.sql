WITH signals AS (
    SELECT service_name, ts, duration_ns FROM spans
    UNION ALL BY NAME
    SELECT service_name, ts, coalesce(upper(severity_text), '') AS severity FROM log_records
    UNION ALL BY NAME
    SELECT service_name, ts, metric_value FROM metrics_gauge
    WHERE metric_name = 'container.cpu.utilization' AND isfinite(metric_value)
)
SELECT service_name, date_trunc('hour', ts) AS hour_start, count(duration_ns) AS span_count,
    avg(duration_ns) AS avg_duration_ns, count(severity) AS log_count,
    count(*) FILTER (severity = 'ERROR') AS error_logs, avg(metric_value) AS avg_cpu
FROM signals
GROUP BY ALL
