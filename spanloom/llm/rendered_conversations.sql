WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place
    FROM (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
    )
    WHERE conv_id IS NOT NULL
), logged AS (
    SELECT conv_id, list((role, text) ORDER BY place) AS said FROM turns GROUP BY conv_id
), maximal AS (
    SELECT conv_id
    FROM logged own ANTI JOIN logged other
        ON other.said[1] = own.said[1] AND other.said[:len(own.said)] = own.said
        AND (len(other.said) > len(own.said) OR other.conv_id < own.conv_id)
), pieces AS (
    SELECT conv_id, place, role, (place - 1) // 1024 AS part,
        regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body,
        '<|im_start|>' || regexp_replace(role, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10)
            || body || chr(10) AS piece,
        (sum(length(piece)) OVER (PARTITION BY conv_id, part ORDER BY place))::BIGINT - 1 AS stop
    FROM turns SEMI JOIN maximal USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns, string_agg(piece, '' ORDER BY place) AS text,
    coalesce(list([stop - length(body), stop] ORDER BY place) FILTER (role = 'assistant'), []) AS trained_spans
FROM pieces
GROUP BY conv_id, part
