WITH means AS (
    SELECT grouping(service_name) = 1 AS is_overall, service_name, memory_state, avg(metric_value) AS avg_bytes
    FROM (SELECT *, point_attributes['state'] AS memory_state FROM metrics_sum)
    WHERE metric_name = 'system.memory.usage' AND isfinite(metric_value)
    GROUP BY GROUPING SETS ((service_name, memory_state), ())
)
SELECT * EXCLUDE (steps),
    format('{:,} {}', round(avg_bytes / pow(1000, steps))::BIGINT, ['B', 'KB', 'MB', 'GB', 'TB'][steps + 1]) AS label
FROM (SELECT *, len([unit FOR unit IN [1e3, 1e6, 1e9, 1e12] IF abs(avg_bytes) >= unit]) AS steps FROM means)
