WITH once AS (
    SELECT DISTINCT ON (trace_id, span_id) *, ts_ns + duration_ns AS end_ns
    FROM spans
    ORDER BY ts_ns, duration_ns, parent_span_id, service_name NULLS FIRST, span_name
), edges AS (
    SELECT p.trace_id, p.span_id, greatest(p.ts_ns, least(p.end_ns, unnest([c.ts_ns, c.end_ns]))) AS at_ns,
        unnest([1, -1]) AS change
    FROM once p JOIN once c ON c.trace_id = p.trace_id AND nullif(c.parent_span_id, '') = p.span_id
    WHERE c.span_id <> p.span_id
), stretches AS (
    SELECT trace_id, span_id, sum(change) OVER w AS running_children, lead(at_ns) OVER w - at_ns AS length_ns
    FROM edges
    WINDOW w AS (PARTITION BY trace_id, span_id ORDER BY at_ns)
), covered AS (
    SELECT trace_id, span_id, sum(length_ns) AS covered_ns FROM stretches WHERE running_children > 0 GROUP BY ALL
)
SELECT service_name, span_name, count(*) AS span_count, sum(duration_ns)::DECIMAL(38, 0) AS total_ns,
    sum(duration_ns - coalesce(covered_ns, 0))::DECIMAL(38, 0) AS self_ns
FROM once LEFT JOIN covered USING (trace_id, span_id)
GROUP BY ALL
