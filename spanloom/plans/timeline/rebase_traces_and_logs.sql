WITH anchors AS (
    SELECT trace_id, min(ts_ns) AS anchor_ns FROM spans GROUP BY trace_id
), ends AS (
    SELECT {{timeline_ends}} FROM anchors
), anchored AS (
    SELECT 'spans' AS source_table, trace_id, span_id, ts_ns, anchor_ns FROM spans JOIN anchors USING (trace_id)
    UNION ALL
    SELECT 'log_records', l.trace_id, span_id, ts_ns, coalesce(anchor_ns, ts_ns)
    FROM log_records l LEFT JOIN anchors a ON a.trace_id = nullif(l.trace_id, '')
), clamped AS (
    SELECT *, greatest(lo, least(hi, anchor_ns)) AS c
    FROM (SELECT *, (SELECT lo FROM ends) AS lo, (SELECT hi FROM ends) AS hi FROM anchored)
    WHERE lo IS NOT NULL
)
SELECT source_table, trace_id, span_id, ts_ns,
    (
        ts_ns - c + epoch_ns(TIMESTAMP '2026-01-01') + (c - lo)::HUGEINT * 600000000000 // greatest(hi - lo, 1)
    )::BIGINT AS new_ts_ns
FROM clamped
