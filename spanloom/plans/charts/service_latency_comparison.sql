SELECT date_trunc('hour', ts) AS hour_start,
    avg(duration_ns) FILTER (service_name = 'payment') AS payment_ns,
    avg(duration_ns) FILTER (service_name = 'cart') AS cart_ns,
    avg(duration_ns) FILTER (service_name = 'shipping') AS shipping_ns
FROM spans
WHERE service_name IN ('payment', 'cart', 'shipping')
GROUP BY ALL
