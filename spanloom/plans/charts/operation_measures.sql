SELECT service_name, span_name, count(*) AS span_count, count(DISTINCT trace_id) AS traces,
    sum(duration_ns)::DECIMAL(38, 0) AS total_ns, avg(duration_ns) AS avg_ns, min(duration_ns) AS min_ns,
    max(duration_ns) AS max_ns, quantile_cont(duration_ns, 0.9) AS p90_ns,
    last(duration_ns ORDER BY ts_ns, duration_ns) AS last_ns, min(trace_id) AS any_trace_id,
    row_number() OVER (ORDER BY count(*) DESC, service_name NULLS LAST, span_name)::INT AS place
FROM spans
GROUP BY service_name, span_name
