SELECT trace_id, span_id, service_name, span_name, (i - 1)::INT AS event_no, e.event_ts, e.event_name,
    e.event_attributes['exception.type'] AS exception_type,
    e.event_attributes['exception.message'] AS exception_message
FROM (SELECT *, unnest(span_events) AS e, generate_subscripts(span_events, 1) AS i FROM spans)
