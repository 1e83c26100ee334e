WITH requests AS (
    SELECT string_split(log_attributes['request'], ' ') AS pieces, log_attributes['status'] AS status
    FROM log_records
    WHERE service_name = 'nginx-demo' AND len(pieces) = 3 AND NOT list_contains(pieces, '')
)
SELECT split_part(pieces[2], '?', 1) AS request_path, count(*) AS requests, count(DISTINCT pieces[1]) AS methods,
    count(*) FILTER (status LIKE '4%') AS client_errors, count(*) FILTER (status LIKE '5%') AS server_errors,
    row_number() OVER (ORDER BY count(*) DESC, request_path)::INT AS place
FROM requests
GROUP BY request_path
QUALIFY place <= 50
