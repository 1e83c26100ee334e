WITH stored(table_name, service_name, ts) AS (
    SELECT 'spans', service_name, ts FROM spans
    UNION ALL SELECT 'log_records', service_name, ts FROM log_records
    UNION ALL SELECT 'web_logs', service_name, ts FROM log_records WHERE service_name = 'nginx-demo'
    UNION ALL SELECT 'metrics_gauge', service_name, ts FROM metrics_gauge
    UNION ALL SELECT 'metrics_sum', service_name, ts FROM metrics_sum
    UNION ALL SELECT 'metrics_histogram', service_name, ts FROM metrics_histogram
    UNION ALL SELECT 'metrics_summary', service_name, ts FROM metrics_summary
    UNION ALL SELECT 'metrics_exp_histogram', service_name, ts FROM metrics_exp_histogram
), listed(table_name) AS (
    SELECT unnest([
        'spans', 'log_records', 'web_logs', 'metrics_gauge', 'metrics_sum', 'metrics_histogram',
        'metrics_summary', 'metrics_exp_histogram'
    ])
)
SELECT table_name, count(ts) AS row_count, count(DISTINCT service_name) AS services, min(ts) AS first_ts,
    max(ts) AS last_ts, count(ts) > 0 AS loaded
FROM listed LEFT JOIN stored USING (table_name)
GROUP BY table_name
