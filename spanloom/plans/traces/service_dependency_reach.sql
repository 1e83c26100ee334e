WITH RECURSIVE once AS (
    SELECT DISTINCT ON (trace_id, span_id) * FROM spans ORDER BY ts_ns, parent_span_id, service_name NULLS FIRST
), links AS MATERIALIZED (
    SELECT DISTINCT p.service_name AS caller, c.service_name AS callee
    FROM once c JOIN once p ON p.trace_id = c.trace_id AND p.span_id = nullif(c.parent_span_id, '')
    WHERE p.service_name <> c.service_name
), chains(caller, dependency, hops) AS (
    SELECT caller, callee, 1 FROM links
    UNION
    SELECT c.caller, l.callee, hops + 1
    FROM chains c JOIN links l ON l.caller = c.dependency
    WHERE hops < (SELECT count(DISTINCT callee) FROM links)
)
SELECT caller, dependency, min(hops) AS hops FROM chains WHERE caller <> dependency GROUP BY ALL
