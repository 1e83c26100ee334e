SELECT date_trunc('hour', ts) AS hour_start, service_name, count(*) AS span_count, max(duration_ns) AS max_ns
FROM spans
WHERE span_kind IN ('SPAN_KIND_SERVER', 'SPAN_KIND_CONSUMER')
    AND (span_attributes['http.method'] <> 'GET' OR duration_ns BETWEEN 50000000 AND 5000000000)
GROUP BY ALL
