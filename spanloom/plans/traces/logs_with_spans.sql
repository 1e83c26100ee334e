WITH emitters AS (
    SELECT DISTINCT ON (trace_id, span_id) *
    FROM spans
    WHERE trace_id <> '' AND span_id <> ''
    ORDER BY ts_ns, duration_ns, span_name, status_code
)
SELECT l.ts_ns, l.service_name, severity_text, trace_id, span_id, span_name, status_code, duration_ns,
    l.ts_ns - s.ts_ns AS offset_ns
FROM log_records l LEFT JOIN emitters s USING (trace_id, span_id)
