WITH {{anchored_lines}}, chosen AS (
    SELECT * FROM anchored WHERE signal_name IN ('logs', 'metrics')
), ends AS (
    SELECT {{timeline_ends}} FROM chosen
), copies AS (
    SELECT *, greatest(lo, least(hi, anchor_ns)) AS clamped, unnest(range(6))::INT AS cycle_no
    FROM (SELECT *, (SELECT lo FROM ends) AS lo, (SELECT hi FROM ends) AS hi FROM chosen)
)
SELECT line_id, cycle_no, signal_name AS destination,
    (
        epoch_ns(TIMESTAMP '2026-01-01') + cycle_no * 600000000000
        + (clamped - lo)::HUGEINT * 600000000000 // greatest(hi - lo, 1)
    )::BIGINT AS send_ns,
    anchor_ns - clamped + send_ns AS new_anchor_ns
FROM copies
