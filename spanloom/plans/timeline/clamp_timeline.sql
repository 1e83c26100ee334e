WITH {{anchored_lines}}, ends AS (SELECT {{timeline_ends}} FROM anchored)
SELECT line_id, signal_name, anchor_ns,
    greatest((SELECT lo FROM ends), least((SELECT hi FROM ends), anchor_ns)) AS clamped_ns,
    row_number() OVER (
        ORDER BY greatest((SELECT lo FROM ends), least((SELECT hi FROM ends), anchor_ns)), line_id
    ) AS place
FROM anchored
