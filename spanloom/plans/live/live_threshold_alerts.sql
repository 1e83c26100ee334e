SELECT service_name, date_trunc('hour', ts) AS hour_start, count(*) AS span_count,
    count(*) FILTER (status_code = 'STATUS_CODE_ERROR') AS failed_spans, failed_spans / span_count AS error_rate
FROM spans
WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000
GROUP BY service_name, hour_start
HAVING 10 * failed_spans > span_count
