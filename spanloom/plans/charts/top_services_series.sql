WITH busiest AS (
    SELECT service_name, row_number() OVER (ORDER BY count(*) DESC, service_name)::INT AS place
    FROM spans
    WHERE service_name IS NOT NULL
    GROUP BY service_name
    QUALIFY place <= 5
)
SELECT service_name, date_trunc('hour', ts) AS hour_start, count(*) AS span_count, place
FROM spans JOIN busiest USING (service_name)
GROUP BY ALL
