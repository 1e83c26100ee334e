SELECT service_name, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS span_count,
    count(*) FILTER (status_code = 'STATUS_CODE_ERROR') AS failed_spans, avg(duration_ns) AS avg_ns,
    max(duration_ns) AS max_ns
FROM spans
GROUP BY ALL
