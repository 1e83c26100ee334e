WITH once AS (
    SELECT DISTINCT ON (trace_id, span_id) *
    FROM spans
    ORDER BY ts_ns, duration_ns, parent_span_id, service_name NULLS FIRST, status_code
)
SELECT p.service_name AS caller, c.service_name AS callee, count(*) AS calls,
    count(*) FILTER (c.status_code = 'STATUS_CODE_ERROR') AS errors, avg(c.duration_ns) AS avg_ns,
    quantile_cont(c.duration_ns, 0.95) AS p95_ns
FROM once c JOIN once p ON p.trace_id = c.trace_id AND p.span_id = nullif(c.parent_span_id, '')
WHERE p.service_name <> c.service_name
GROUP BY ALL
