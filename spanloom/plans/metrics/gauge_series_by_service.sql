SELECT date_trunc('hour', ts) AS hour_start, service_name, point_attributes['state'] AS cpu_state,
    count(*) AS point_count, avg(metric_value) AS avg_val, min(metric_value) AS min_val,
    max(metric_value) AS max_val, last(metric_value ORDER BY ts_ns, metric_value) AS last_val
FROM metrics_gauge
WHERE metric_name = 'system.cpu.utilization' AND isfinite(metric_value)
GROUP BY ALL
