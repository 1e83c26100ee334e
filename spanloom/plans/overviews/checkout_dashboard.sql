WITH hourly_spans AS (
    SELECT *, date_trunc('hour', ts) AS h FROM spans
), own AS (
    SELECT * FROM hourly_spans WHERE service_name = 'checkout'
), placed AS (
    SELECT * FROM own WHERE span_name = 'oteldemo.CheckoutService/PlaceOrder'
), errors AS (
    SELECT service_name, date_trunc('hour', ts) AS h FROM log_records WHERE upper(severity_text) = 'ERROR'
), gauges AS (
    SELECT metric_name, date_trunc('hour', ts) AS h, avg(metric_value) AS mean
    FROM metrics_gauge
    WHERE isfinite(metric_value)
    GROUP BY ALL
)
SELECT 'orders' AS tile, NULL AS hour_start, NULL AS group_name, count(*)::DOUBLE AS figure FROM placed
UNION ALL SELECT 'order_avg', NULL, NULL, avg(duration_ns) FROM placed
UNION ALL SELECT 'order_p95', NULL, NULL, quantile_cont(duration_ns, 0.95) FROM placed
UNION ALL SELECT 'errors', NULL, NULL, count(*) FROM errors WHERE service_name = 'checkout'
UNION ALL SELECT 'hourly_p50', h, NULL, quantile_cont(duration_ns, 0.5) FROM placed GROUP BY h
UNION ALL SELECT 'hourly_p95', h, NULL, quantile_cont(duration_ns, 0.95) FROM placed GROUP BY h
UNION ALL SELECT 'hourly_p99', h, NULL, quantile_cont(duration_ns, 0.99) FROM placed GROUP BY h
UNION ALL SELECT 'throughput', h, span_name, count(*) FROM own GROUP BY h, span_name
UNION ALL SELECT 'downstream_avg', h, span_name, avg(duration_ns) FROM own GROUP BY h, span_name
UNION ALL SELECT 'hourly_errors', h, service_name, count(*) FROM errors
    WHERE service_name = 'checkout' GROUP BY h, service_name
UNION ALL SELECT 'backend_avg', h, service_name, avg(duration_ns) FROM hourly_spans
    WHERE service_name IN ('payment', 'cart', 'shipping', 'currency') GROUP BY h, service_name
UNION ALL SELECT 'backend_errors', h, service_name, count(*) FROM errors
    WHERE service_name IN ('payment', 'cart', 'shipping', 'currency') GROUP BY h, service_name
UNION ALL SELECT 'container_cpu', h, NULL, mean FROM gauges WHERE metric_name = 'container.cpu.utilization'
UNION ALL SELECT 'cache_memory', h, NULL, mean FROM gauges WHERE metric_name = 'redis.memory.used'
