WITH {{payload_records}}, elements AS (
    SELECT *, unnest(json_extract(p, '$.quantileValues[*]')) AS q, unnest([1]) AS at_least_one_row
    FROM raw_points
    WHERE wire_type = 'summary'
)
SELECT line_id, metric_name, service_name, ts_ns, labels,
    coalesce((p ->> 'count')::BIGINT, 0) AS obs_count, coalesce((p ->> 'sum')::DOUBLE, 0) AS obs_sum,
    CASE WHEN q IS NOT NULL THEN coalesce((q ->> 'quantile')::DOUBLE, 0) END AS quantile_level,
    CASE WHEN q IS NOT NULL THEN coalesce((q ->> 'value')::DOUBLE, 0) END AS quantile_value
FROM elements
