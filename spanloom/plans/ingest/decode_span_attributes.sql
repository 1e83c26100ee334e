WITH {{payload_records}}, entries AS (
    SELECT line_id, coalesce(r ->> 'spanId', '') AS span_id, unnest([
        a FOR a, i IN json_extract(r, '$.attributes[*]')
        IF NOT list_contains((r ->> '$.attributes[*].key')[i + 1:], a ->> 'key')
    ]) AS entry
    FROM records
    WHERE signal = 'traces'
), decoded AS (
    SELECT *, coalesce(replace(json_keys(entry, '$.value')[1], 'Value', ''), 'empty') AS value_kind,
        coalesce(entry ->> ('$.value.' || value_kind || 'Value'), '') AS text
    FROM entries
)
SELECT line_id, span_id, entry ->> 'key' AS attr_key, value_kind,
    CASE WHEN value_kind IN ('string', 'int', 'bool', 'empty') THEN text END AS scalar_text,
    CASE WHEN value_kind IN ('int', 'double') THEN text::DOUBLE END AS number_value, text AS stored_text
FROM decoded
