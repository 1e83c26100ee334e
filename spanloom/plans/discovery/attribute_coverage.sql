WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, service_name) AS service_rows
    FROM (
        SELECT 'spans' AS source_table, service_name, span_attributes AS attributes FROM spans
        UNION ALL SELECT 'log_records', service_name, log_attributes FROM log_records
    )
)
SELECT source_table, service_name, e.key AS attr_key, count(*) AS rows_with_key,
    count(*) / min(service_rows) AS coverage, count(DISTINCT e.value) AS distinct_values,
    avg(regexp_full_match(e.value, {{plain_decimal}})::INT) AS numeric_share
FROM (SELECT *, unnest(map_entries(attributes)) AS e FROM owned)
GROUP BY ALL
