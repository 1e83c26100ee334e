WITH kept AS (
    SELECT *, (metric_type, metric_name, service_name, temporality, {{series_maps}}) AS series
    FROM (
        SELECT 'histogram' AS metric_type, * FROM metrics_histogram
        UNION ALL BY NAME SELECT 'exponential histogram' AS metric_type, * FROM metrics_exp_histogram
    )
    QUALIFY row_number() OVER (
        PARTITION BY series, ts_ns ORDER BY obs_count DESC, obs_sum DESC NULLS LAST, {{agreeing_time_first}}
    ) = 1
), added AS (
    SELECT *, if(is_whole, obs_count, obs_count - old_count) AS n, if(is_whole, obs_sum, obs_sum - old_sum) AS s
    FROM (
        SELECT *, lag(obs_count) OVER w AS old_count, lag(obs_sum) OVER w AS old_sum,
            temporality = 1 OR obs_count < lag(obs_count) OVER w AS is_whole
        FROM kept
        WINDOW w AS (PARTITION BY series ORDER BY ts_ns)
    )
)
SELECT metric_type, metric_name, service_name, date_trunc('hour', ts) AS hour_start, sum(n)::BIGINT AS observations,
    sum(s) AS total, sum(s) / nullif(sum(n) FILTER (s IS NOT NULL), 0) AS mean
FROM added
WHERE n IS NOT NULL
GROUP BY ALL
