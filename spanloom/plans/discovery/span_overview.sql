SELECT count(*) AS total_spans, count(DISTINCT service_name) AS services,
    count(DISTINCT span_name) AS span_names, min(ts) AS earliest, max(ts) AS latest
FROM spans
