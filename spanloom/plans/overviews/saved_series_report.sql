WITH {{saved_selections}}, cells AS (
    SELECT series_id, agg_fn, CASE WHEN series_type = 'time' THEN date_trunc('hour', ts) END AS hour_start,
        coalesce(group_label, '') AS label, count(ts) AS row_count, count(DISTINCT text) AS distinct_count,
        list(number ORDER BY number) FILTER (number IS NOT NULL) AS numbers,
        last(number ORDER BY ts_ns, number) FILTER (number IS NOT NULL) AS newest,
        min(quantile_level) * (count(number) - 1) AS pos
    FROM saved_series LEFT JOIN selected USING (series_id)
    WHERE series_type = 'number' OR ts IS NOT NULL
    GROUP BY ALL
)
SELECT series_id, hour_start, label AS group_label,
    CASE agg_fn
        WHEN 'count' THEN row_count
        WHEN 'count_distinct' THEN distinct_count
        WHEN 'sum' THEN list_sum(numbers)
        WHEN 'avg' THEN list_avg(numbers)
        WHEN 'min' THEN numbers[1]
        WHEN 'max' THEN numbers[-1]
        WHEN 'last_value' THEN newest
        WHEN 'quantile' THEN numbers[floor(pos)::INT + 1] * (1 - pos % 1) + numbers[ceil(pos)::INT + 1] * (pos % 1)
    END AS figure
FROM cells
