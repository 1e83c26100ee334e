SELECT span_name, count(*) AS span_count, row_number() OVER (ORDER BY count(*) DESC, span_name)::INT AS place
FROM spans
WHERE service_name = 'checkout'
GROUP BY span_name
