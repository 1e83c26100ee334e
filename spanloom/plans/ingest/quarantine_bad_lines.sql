WITH {{access_requests}}, lines AS (
    SELECT 'otlp_lines' AS source_table, line_id, file_name, raw_line,
        CASE WHEN NOT regexp_matches(raw_line, {{time_field}}) THEN 'no_time' END AS time_fault
    FROM otlp_lines
    UNION ALL
    SELECT 'access_lines', line_id, file_name, raw_line,
        CASE WHEN (j ->> 'time_local') IS NULL THEN 'no_time' WHEN ts IS NULL THEN 'bad_time' END
    FROM access_objects
)
SELECT source_table, line_id, file_name,
    CASE WHEN trim(raw_line, {{white_space}}) = '' THEN 'blank'
        WHEN NOT {{is_object}} THEN 'bad_json'
        ELSE time_fault
    END AS reason
FROM lines
WHERE reason IS NOT NULL
