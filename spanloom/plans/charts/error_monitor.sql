WITH events AS (
    SELECT service_name, ts, true AS is_span, status_code = 'STATUS_CODE_ERROR' AS is_error FROM spans
    UNION ALL SELECT service_name, ts, false, upper(severity_text) = 'ERROR' FROM log_records
)
SELECT service_name, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (is_span) AS span_count, count(*) FILTER (is_span AND is_error) AS failed_spans,
    count(*) FILTER (NOT is_span) AS log_count, count(*) FILTER (NOT is_span AND is_error) AS error_logs,
    failed_spans / nullif(span_count, 0) AS span_error_rate, error_logs / nullif(log_count, 0) AS log_error_rate
FROM events
GROUP BY service_name, hour_start
