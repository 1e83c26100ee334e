WITH {{histogram_intervals}}, grouped AS (
    SELECT struct_pack(metric_name, service_name) AS g, explicit_bounds AS bounds, delta_counts AS counts
    FROM intervals
), {{bucket_percentiles}}
SELECT g.metric_name, g.service_name, explicit_bounds, total, p50, p95, p99 FROM percentiles
