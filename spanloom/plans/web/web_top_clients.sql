SELECT log_attributes['remote_addr'] AS remote_addr, count(*) AS requests,
    count(*) FILTER (log_attributes['status'][1] IN ('4', '5')) AS errors,
    sum(CASE WHEN regexp_full_match(log_attributes['body_bytes_sent'], '[0-9]{1,12}')
        THEN log_attributes['body_bytes_sent']::BIGINT ELSE 0
    END)::BIGINT AS bytes_sent,
    row_number() OVER (ORDER BY count(*) DESC, remote_addr)::INT AS place
FROM log_records
WHERE service_name = 'nginx-demo' AND remote_addr IS NOT NULL
GROUP BY remote_addr
QUALIFY place <= 20
