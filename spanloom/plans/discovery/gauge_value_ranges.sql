SELECT metric_name, count(*) AS samples, min(usable) AS min_val, round(avg(usable), 4) AS avg_val,
    max(usable) AS max_val, row_number() OVER (ORDER BY count(*) DESC, metric_name)::INT AS place
FROM (SELECT metric_name, CASE WHEN isfinite(metric_value) THEN metric_value END AS usable FROM metrics_gauge)
GROUP BY metric_name
