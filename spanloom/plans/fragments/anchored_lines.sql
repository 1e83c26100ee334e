anchored AS (
    SELECT line_id, {{file_signal}} AS signal_name,
        list_min(regexp_extract_all(raw_line, {{time_field}}, 2)::BIGINT[]) AS anchor_ns
    FROM otlp_lines
    WHERE signal_name IS NOT NULL AND anchor_ns IS NOT NULL
)
