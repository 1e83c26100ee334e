WITH RECURSIVE once AS MATERIALIZED (
    SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, nullif(parent_span_id, '') AS parent, service_name
    FROM spans
    ORDER BY ts_ns, parent_span_id, service_name NULLS FIRST
), placed(trace_id, span_id, depth, top_span_id, top_service) AS (
    SELECT s.trace_id, s.span_id, 0, s.span_id, s.service_name
    FROM once s ANTI JOIN once p ON p.trace_id = s.trace_id AND p.span_id = s.parent
    UNION ALL
    SELECT c.trace_id, c.span_id, depth + 1, top_span_id, top_service
    FROM placed p JOIN once c ON c.trace_id = p.trace_id AND c.parent = p.span_id
)
SELECT trace_id, span_id, depth, top_span_id, top_service FROM once LEFT JOIN placed USING (trace_id, span_id)
