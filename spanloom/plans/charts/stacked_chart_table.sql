WITH errors AS (
    SELECT date_trunc('hour', ts) AS hour_start, coalesce(service_name, '') AS service
    FROM log_records
    WHERE upper(severity_text) = 'ERROR'
)
SELECT hour_start,
    count(*) FILTER (service = 'payment') AS payment, count(*) FILTER (service = 'cart') AS cart,
    count(*) FILTER (service = 'shipping') AS shipping, count(*) FILTER (service = 'currency') AS currency,
    count(*) FILTER (service NOT IN ('payment', 'cart', 'shipping', 'currency')) AS other_services
FROM range(TIMESTAMPTZ '2025-06-03 00:00:00+00', TIMESTAMPTZ '2025-06-05 00:00:00+00', INTERVAL 1 HOUR)
    AS axis(hour_start)
LEFT JOIN errors USING (hour_start)
GROUP BY hour_start
