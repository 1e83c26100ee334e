SELECT log_attributes['status'] AS status, count(*) AS requests,
    row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST)::INT AS place
FROM log_records
WHERE service_name = 'nginx-demo'
GROUP BY status
