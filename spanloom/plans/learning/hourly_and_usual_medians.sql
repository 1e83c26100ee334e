WITH usual AS (
    SELECT service_name, span_name, quantile_cont(duration_ns, 0.5) AS expected_ns
    FROM spans
    WHERE ts < TIMESTAMPTZ '2025-06-04 00:00:00+00'
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT service_name, span_name, date_trunc('hour', ts) AS hour_start, count(*) AS span_count,
    quantile_cont(duration_ns, 0.5) AS median_ns, expected_ns
FROM spans JOIN usual USING (service_name, span_name)
WHERE ts >= TIMESTAMPTZ '2025-06-04 00:00:00+00'
GROUP BY ALL
