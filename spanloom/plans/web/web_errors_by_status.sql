SELECT date_trunc('hour', ts) AS hour_start, status, status[1] || 'xx' AS status_class, count(*) AS errors
FROM (SELECT ts, log_attributes['status'] AS status FROM log_records WHERE service_name = 'nginx-demo')
WHERE status[1] IN ('4', '5')
GROUP BY ALL
