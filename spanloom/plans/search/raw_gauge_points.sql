SELECT ts, service_name, resource_attributes['host.name'] AS host_name, metric_value
FROM metrics_gauge
WHERE metric_name = 'container.memory.percent' AND ts::DATE = DATE '2025-06-04' AND isfinite(metric_value)
