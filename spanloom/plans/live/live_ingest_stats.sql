WITH lines AS (
    SELECT {{file_signal}} AS signal_name, received_at, raw_line FROM otlp_lines
    UNION ALL SELECT 'nginx', received_at, raw_line FROM access_lines
), windows AS (
    SELECT signal_name, time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, count(*) AS line_count,
        count(*) FILTER (NOT {{is_object}}) AS errors
    FROM lines
    WHERE signal_name IS NOT NULL AND trim(raw_line, {{white_space}}) <> ''
    GROUP BY ALL
)
SELECT *, line_count / 10 AS per_second, (sum(line_count) OVER w)::BIGINT AS running_lines,
    (sum(errors) OVER w)::BIGINT AS running_errors
FROM windows
WINDOW w AS (PARTITION BY signal_name ORDER BY window_start)
