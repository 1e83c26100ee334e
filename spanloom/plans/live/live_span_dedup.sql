SELECT DISTINCT ON (trace_id, span_id, ts_ns) trace_id, span_id, ts_ns, service_name, span_name, duration_ns
FROM spans
WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 86400000000
ORDER BY trace_id, span_id, ts_ns, received_at, service_name NULLS FIRST, span_name, duration_ns
