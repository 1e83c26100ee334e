WITH accepted AS (
    SELECT *, (metric_name, service_name, {{series_maps}}) AS series
    FROM metrics_sum
    WHERE is_monotonic AND temporality = 2 AND isfinite(metric_value)
    QUALIFY coalesce(ts_ns > max(ts_ns) OVER (
        PARTITION BY series ORDER BY received_at, ts_ns, metric_value DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT metric_name, service_name, {{series_labels}}, ts_ns, metric_value,
    if(metric_value < lag(metric_value) OVER w, metric_value, metric_value - lag(metric_value) OVER w) AS increase
FROM accepted
WINDOW w AS (PARTITION BY series ORDER BY ts_ns)
