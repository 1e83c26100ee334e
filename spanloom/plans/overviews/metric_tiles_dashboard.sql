WITH points AS (
    SELECT *, if(metric_name = 'app.requests', 'failed_share', 'network_rate') AS tile
    FROM metrics_sum
    WHERE is_monotonic AND isfinite(metric_value) AND metric_name IN ('app.requests', 'system.network.io')
    UNION ALL BY NAME
    SELECT *, 'rpc_p95' AS tile
    FROM metrics_histogram
    WHERE metric_name = 'rpc.server.duration' AND len(explicit_bounds) > 0
        AND len(bucket_counts) = len(explicit_bounds) + 1
    UNION ALL BY NAME
    SELECT *, 'gc_mean' AS tile FROM metrics_summary WHERE metric_name = 'runtime.gc.pause' AND isfinite(obs_sum)
    UNION ALL BY NAME
    SELECT *, 'query_mean' AS tile
    FROM metrics_exp_histogram
    WHERE metric_name = 'db.query.duration' AND isfinite(obs_sum)
), single AS (
    SELECT *, (
        tile, service_name, temporality, explicit_bounds,
        list_sort(map_entries(resource_attributes)), list_sort(map_entries(point_attributes))
    ) AS series
    FROM points
    QUALIFY row_number() OVER (
        PARTITION BY series, ts_ns ORDER BY metric_value DESC, obs_count DESC, bucket_counts DESC, obs_sum DESC
    ) = 1
), differences AS (
    SELECT *, lag(ts_ns) OVER in_order IS NULL AS is_first,
        metric_value - lag(metric_value) OVER in_order AS value_rise,
        obs_count - lag(obs_count) OVER in_order AS count_rise,
        obs_sum - lag(obs_sum) OVER in_order AS sum_rise,
        [pair[1] - pair[2] FOR pair IN list_zip(bucket_counts, lag(bucket_counts) OVER in_order)] AS bucket_rises
    FROM single
    WINDOW in_order AS (PARTITION BY series ORDER BY ts_ns)
), contributions AS (
    SELECT tile, to_timestamp(ts_ns // 1800000000000 * 1800) AS bucket_start, explicit_bounds, point_attributes,
        temporality = 1 OR value_rise < 0 OR count_rise < 0 OR list_min(bucket_rises) < 0 AS is_whole,
        if(is_whole, metric_value, value_rise) AS increase, if(is_whole, obs_count, count_rise) AS observations,
        if(is_whole, obs_sum, sum_rise) AS observed, if(is_whole, bucket_counts, bucket_rises) AS counts
    FROM differences
    WHERE (temporality = 1 OR NOT is_first)
        AND ts_ns >= epoch_ns(TIMESTAMP '2025-06-04 00:00:00') AND ts_ns < epoch_ns(TIMESTAMP '2025-06-04 12:00:00')
), buckets AS (
    SELECT tile, bucket_start, explicit_bounds, i, sum(counts[i]) AS n,
        sum(n) OVER (PARTITION BY bucket_start, explicit_bounds ORDER BY i) AS reached,
        sum(n) OVER (PARTITION BY bucket_start, explicit_bounds) AS total
    FROM (SELECT *, generate_subscripts(counts, 1) AS i FROM contributions WHERE tile = 'rpc_p95')
    GROUP BY tile, bucket_start, explicit_bounds, i
), holding AS (
    SELECT *, if(i = 1, 0, explicit_bounds[i - 1]) AS low, coalesce(explicit_bounds[i], low) AS high
    FROM buckets
    WHERE 100 * reached >= 95 * total
    QUALIFY row_number() OVER (PARTITION BY bucket_start, explicit_bounds ORDER BY i) = 1
)
SELECT tile, bucket_start, explicit_bounds,
    low + (high - low) * (95 * total - 100 * (reached - n)) / 100 / nullif(n, 0) AS figure
FROM holding
UNION ALL
SELECT tile, bucket_start, NULL,
    CASE tile
        WHEN 'network_rate' THEN sum(increase) / 1800
        WHEN 'failed_share' THEN sum(if(point_attributes['outcome'] = 'failed', increase, 0)) / nullif(sum(increase), 0)
        ELSE sum(observed) / nullif(sum(observations), 0)
    END
FROM contributions
WHERE tile != 'rpc_p95'
GROUP BY tile, bucket_start
