WITH tiles(tile, metric_name) AS (
    VALUES ('system_cpu', 'system.cpu.utilization'), ('system_memory', 'system.memory.utilization'),
        ('container_cpu', 'container.cpu.utilization'), ('container_memory', 'container.memory.percent')
), gauges AS (
    SELECT * FROM metrics_gauge WHERE isfinite(metric_value)
)
SELECT tile, NULL AS hour_start, avg(metric_value) AS figure
FROM tiles LEFT JOIN gauges USING (metric_name)
GROUP BY tile
UNION ALL
SELECT 'hourly_' || tile, date_trunc('hour', ts), avg(metric_value)
FROM tiles JOIN gauges USING (metric_name)
WHERE tile <> 'container_memory'
GROUP BY ALL
UNION ALL
SELECT 'hourly_network_io', date_trunc('hour', ts), sum(metric_value)
FROM metrics_sum
WHERE metric_name = 'system.network.io' AND isfinite(metric_value)
GROUP BY ALL
