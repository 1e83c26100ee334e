WITH RECURSIVE once AS (
    SELECT DISTINCT ON (trace_id, span_id) *
    FROM spans
    ORDER BY ts_ns, parent_span_id, service_name NULLS FIRST, status_code
), failed AS MATERIALIZED (
    SELECT trace_id, span_id, nullif(parent_span_id, '') AS parent, service_name
    FROM once
    WHERE status_code = 'STATUS_CODE_ERROR'
), walks(trace_id, span_id, service_name, visited, at_service, next_id) AS (
    SELECT s.trace_id, s.span_id, s.service_name, [s.span_id], s.service_name, s.parent
    FROM failed s ANTI JOIN failed c ON c.trace_id = s.trace_id AND c.parent = s.span_id
    UNION ALL
    SELECT w.trace_id, w.span_id, w.service_name, visited || [p.span_id], p.service_name, p.parent
    FROM walks w JOIN failed p ON p.trace_id = w.trace_id AND p.span_id = w.next_id
    WHERE NOT list_contains(visited, p.span_id)
)
SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, service_name, (len(visited) - 1)::INT AS hops,
    visited[-1] AS surfaced_span_id, at_service AS surfaced_service
FROM walks
ORDER BY hops DESC
