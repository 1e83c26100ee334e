WITH entries(section, entry, row_count) AS (
    SELECT 'span_service', service_name, count(*) FROM spans GROUP BY service_name
    UNION ALL SELECT 'log_service', service_name, count(*) FROM log_records GROUP BY service_name
    UNION ALL SELECT DISTINCT 'span_key', unnest(map_keys(span_attributes)), NULL FROM spans
    UNION ALL SELECT DISTINCT 'log_key', unnest(map_keys(log_attributes)), NULL FROM log_records
    UNION ALL SELECT DISTINCT 'web_key', unnest(map_keys(log_attributes)), NULL FROM log_records
        WHERE service_name = 'nginx-demo'
    UNION ALL SELECT DISTINCT 'gauge_metric', metric_name, NULL FROM metrics_gauge
    UNION ALL SELECT DISTINCT 'sum_metric', metric_name, NULL FROM metrics_sum
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY row_count DESC, entry NULLS LAST)::INT AS place,
    entry, row_count
FROM entries
QUALIFY place <= 100 OR section NOT IN ('span_key', 'log_key')
