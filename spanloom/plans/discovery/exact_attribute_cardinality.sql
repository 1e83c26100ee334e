WITH maps(source_table, map_column, entries) AS (
    SELECT 'spans', 'resource_attributes', resource_attributes FROM spans
    UNION ALL SELECT 'spans', 'span_attributes', span_attributes FROM spans
    UNION ALL SELECT 'log_records', 'resource_attributes', resource_attributes FROM log_records
    UNION ALL SELECT 'log_records', 'log_attributes', log_attributes FROM log_records
    UNION ALL SELECT 'metrics_gauge', 'resource_attributes', resource_attributes FROM metrics_gauge
    UNION ALL SELECT 'metrics_gauge', 'point_attributes', point_attributes FROM metrics_gauge
    UNION ALL SELECT 'metrics_sum', 'resource_attributes', resource_attributes FROM metrics_sum
    UNION ALL SELECT 'metrics_sum', 'point_attributes', point_attributes FROM metrics_sum
)
SELECT source_table, map_column, e.key AS attr_key, count(*) AS rows_with_key,
    count(DISTINCT e.value) AS distinct_values
FROM (SELECT *, unnest(map_entries(entries)) AS e FROM maps)
GROUP BY ALL
