kept AS (
    SELECT *, (metric_name, service_name, temporality, explicit_bounds, {{series_maps}}) AS series
    FROM metrics_histogram
    WHERE len(bucket_counts) = len(explicit_bounds) + 1
    QUALIFY row_number() OVER (
        PARTITION BY series, ts_ns
        ORDER BY obs_count DESC, bucket_counts DESC, obs_sum DESC NULLS LAST, {{agreeing_time_first}}
    ) = 1
), paired AS (
    SELECT *, lag(bucket_counts) OVER w AS old_counts, lag(obs_sum) OVER w AS old_sum
    FROM kept
    WINDOW w AS (PARTITION BY series ORDER BY ts_ns)
), intervals AS (
    SELECT *, [c - old_counts[i] FOR c, i IN bucket_counts] AS rises,
        temporality <> 1 AND list_min(rises) < 0 AS was_reset,
        CASE WHEN temporality = 1 OR was_reset THEN bucket_counts ELSE rises END AS delta_counts,
        CASE WHEN temporality = 1 OR was_reset THEN obs_sum ELSE obs_sum - old_sum END AS delta_sum
    FROM paired
    WHERE temporality = 1 OR old_counts IS NOT NULL
)
