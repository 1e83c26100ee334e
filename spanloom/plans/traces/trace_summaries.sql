WITH once AS (
    SELECT DISTINCT ON (trace_id, span_id) *
    FROM spans
    ORDER BY ts_ns, duration_ns, parent_span_id, service_name NULLS FIRST, span_name, status_code
)
SELECT s.trace_id, count(*) AS span_count, count(DISTINCT s.service_name) AS services,
    count(*) FILTER (s.status_code = 'STATUS_CODE_ERROR') AS error_spans,
    count(*) FILTER (s.parent_span_id <> '' AND p.span_id IS NULL) AS orphan_spans,
    min(s.ts_ns) AS start_ns, max(s.ts_ns + s.duration_ns) - min(s.ts_ns) AS length_ns,
    first(s.service_name ORDER BY s.ts_ns, s.span_id) FILTER (s.parent_span_id = '') AS root_service,
    first(s.span_name ORDER BY s.ts_ns, s.span_id) FILTER (s.parent_span_id = '') AS root_name
FROM once s LEFT JOIN once p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
GROUP BY s.trace_id
