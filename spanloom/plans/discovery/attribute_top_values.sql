WITH entries AS (
    SELECT 'spans' AS source_table, unnest(map_entries(span_attributes)) AS e FROM spans
    UNION ALL SELECT 'log_records', unnest(map_entries(log_attributes)) FROM log_records
), counts AS (
    SELECT source_table, e.key AS attr_key, e.value AS attr_value, count(*) AS row_count FROM entries GROUP BY ALL
)
SELECT source_table, attr_key,
    row_number() OVER (PARTITION BY source_table, attr_key ORDER BY row_count DESC, attr_value)::INT AS place,
    attr_value, row_count
FROM counts
QUALIFY place <= 10
