SELECT service_name, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (status_code = 'STATUS_CODE_ERROR') AS failed_spans, count(*) AS span_count,
    failed_spans / span_count AS error_rate
FROM spans
GROUP BY service_name, hour_start
HAVING 10 * failed_spans > span_count
