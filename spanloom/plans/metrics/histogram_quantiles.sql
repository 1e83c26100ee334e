WITH {{histogram_intervals}}, grouped AS (
    SELECT {'rpc_service': point_attributes['rpc.service'], 'hour_start': date_trunc('hour', ts)} AS g,
        explicit_bounds AS bounds, delta_counts AS counts
    FROM intervals
    WHERE metric_name = 'rpc.server.duration'
), {{bucket_percentiles}}
SELECT g.rpc_service, g.hour_start, explicit_bounds, total, p50, p95, p99 FROM percentiles
