WITH known AS (
    SELECT list(DISTINCT service_name) FILTER (service_name IS NOT NULL) AS names
    FROM (SELECT service_name FROM spans UNION SELECT service_name FROM log_records)
), missing AS (
    SELECT DISTINCT t.operand AS requested, (SELECT names FROM known) AS names
    FROM (SELECT unnest(filter_terms) AS t FROM saved_series)
    WHERE t.field_name = 'service_name' AND t.test_op = 'equals'
), spelled AS (
    SELECT *, string_split(lower(requested), '') AS a, string_split(lower(suggestion), '') AS b
    FROM (SELECT requested, unnest(names) AS suggestion FROM missing WHERE NOT list_contains(names, requested))
), scored AS (
    -- The function counts bytes, so each character of a pair is first replaced by a one-byte stand-in.
    SELECT requested, suggestion, levenshtein(
        array_to_string([chr(list_position(a || b, c)) FOR c IN a], ''),
        array_to_string([chr(list_position(a || b, c)) FOR c IN b], '')
    )::INT AS distance
    FROM spelled
)
SELECT requested, row_number() OVER (PARTITION BY requested ORDER BY distance, suggestion)::INT AS place,
    suggestion, distance
FROM scored
QUALIFY place <= 3
