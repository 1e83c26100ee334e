SELECT ts, service_name, severity_text, body, log_attributes['status'] AS status
FROM log_records
WHERE upper(severity_text) = 'ERROR' OR (service_name = 'nginx-demo' AND status LIKE '5%')
