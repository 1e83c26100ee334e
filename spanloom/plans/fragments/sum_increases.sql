kept AS (
    SELECT *, (metric_name, service_name, temporality, is_monotonic, {{series_maps}}) AS series
    FROM metrics_sum
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY series, ts_ns ORDER BY metric_value DESC, {{agreeing_time_first}}) = 1
), increases AS (
    SELECT *, (ts_ns - lag(ts_ns) OVER w) / 1e9 AS seconds,
        CASE WHEN temporality = 1 OR (is_monotonic AND metric_value < lag(metric_value) OVER w) THEN metric_value
            ELSE metric_value - lag(metric_value) OVER w
        END AS increase
    FROM kept
    WINDOW w AS (PARTITION BY series ORDER BY ts_ns)
)
