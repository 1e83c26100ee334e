WITH cut AS (
    SELECT line_id, regexp_split_to_array(trim(raw_line, {{white_space}}), {{time_field}}) AS pieces,
        regexp_extract_all(raw_line, {{time_field}}, 1) AS time_keys,
        regexp_extract_all(raw_line, {{time_field}}, 2)::HUGEINT[] AS times
    FROM otlp_lines
    WHERE {{file_signal}} IS NOT NULL
)
SELECT line_id,
    array_to_string([
        piece || coalesce('"' || time_keys[i] || '":"' || (times[i] + 2592000000000001) || '"', '')
        FOR piece, i IN pieces
    ], '') AS payload,
    len(times)::INT AS shifted_fields
FROM cut
WHERE len(times) > 0
