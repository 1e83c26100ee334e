SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, ts) END AS period_start, count(*) AS requests,
    count(DISTINCT log_attributes['remote_addr']) AS unique_clients
FROM (SELECT unnest(['hour', 'day', 'all']) AS grain, * FROM log_records WHERE service_name = 'nginx-demo')
GROUP BY ALL
