SELECT severity_text, count(*) AS log_count,
    row_number() OVER (ORDER BY count(*) DESC, severity_text NULLS LAST)::INT AS place
FROM log_records
GROUP BY severity_text
