WITH kept AS (
    SELECT *, (metric_name, service_name, {{series_maps}}) AS series
    FROM metrics_summary
    QUALIFY row_number() OVER (
        PARTITION BY series, ts_ns ORDER BY obs_count DESC, obs_sum DESC, {{agreeing_time_first}}
    ) = 1
), paired AS (
    SELECT *, obs_count - lag(obs_count) OVER w AS more, obs_sum - lag(obs_sum) OVER w AS added
    FROM kept
    WINDOW w AS (PARTITION BY series ORDER BY ts_ns)
)
SELECT metric_name, service_name, date_trunc('hour', ts) AS hour_start,
    sum(if(more < 0, obs_count, more))::BIGINT AS observations, sum(if(more < 0, obs_sum, added)) AS total,
    total / nullif(observations, 0) AS mean
FROM paired
WHERE more IS NOT NULL
GROUP BY metric_name, service_name, hour_start
