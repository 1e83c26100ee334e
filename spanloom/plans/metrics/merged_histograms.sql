WITH {{histogram_intervals}}, gathered AS (
    SELECT metric_name, service_name, ts::DATE AS event_date, explicit_bounds, list(delta_counts) AS points,
        sum(list_sum(delta_counts))::BIGINT AS total,
        sum(delta_sum) / nullif(sum(list_sum(delta_counts)) FILTER (delta_sum IS NOT NULL), 0) AS mean
    FROM intervals
    GROUP BY ALL
)
SELECT metric_name, service_name, event_date, explicit_bounds,
    [list_sum([counts[i] FOR counts IN points])::BIGINT FOR i IN range(1, len(explicit_bounds) + 2)]
        AS bucket_counts,
    total, mean
FROM gathered
