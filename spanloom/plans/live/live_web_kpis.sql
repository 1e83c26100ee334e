WITH {{access_requests}}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
    count(*) FILTER ((j ->> 'status')[1] IN ('4', '5')) AS errors,
    count(DISTINCT j ->> 'remote_addr') AS unique_clients,
    avg(CASE WHEN regexp_full_match(j ->> 'upstream_response_time', {{plain_decimal}})
        THEN (j ->> 'upstream_response_time')::DOUBLE
    END) AS avg_response
FROM requests
GROUP BY ALL
