{{payload_records}}, stored AS (
    SELECT 'spans' AS target_table, service_name, ts_ns FROM raw_spans
    UNION ALL
    SELECT 'log_records', service_name, ts_ns FROM raw_logs
    UNION ALL
    SELECT 'metrics_' || replace(wire_type, 'exponentialHistogram', 'exp_histogram'), service_name, ts_ns
    FROM raw_points
)
