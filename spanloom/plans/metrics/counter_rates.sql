WITH {{sum_increases}}
SELECT metric_name, service_name, date_trunc('hour', ts) AS hour_start, sum(increase) AS increase,
    sum(increase) / 3600 AS per_second
FROM increases
WHERE is_monotonic AND increases.increase IS NOT NULL
GROUP BY ALL
