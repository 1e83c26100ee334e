WITH points AS (
    SELECT 'gauge' AS metric_type, * FROM metrics_gauge
    UNION ALL BY NAME SELECT 'sum' AS metric_type, * FROM metrics_sum
    UNION ALL BY NAME SELECT 'histogram' AS metric_type, * FROM metrics_histogram
    UNION ALL BY NAME SELECT 'summary' AS metric_type, * FROM metrics_summary
    UNION ALL BY NAME SELECT 'exponential histogram' AS metric_type, * FROM metrics_exp_histogram
)
SELECT metric_type, metric_name, count(*) AS point_count,
    count(DISTINCT (service_name, {{series_maps}})) AS series_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM points
GROUP BY metric_type, metric_name
