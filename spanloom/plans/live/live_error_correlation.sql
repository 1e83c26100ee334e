SELECT DISTINCT trace_id, span_id, s.ts_ns AS span_ts_ns, span_name, l.ts_ns AS log_ts_ns, body
FROM spans s JOIN log_records l USING (trace_id, span_id)
WHERE status_code = 'STATUS_CODE_ERROR' AND upper(severity_text) = 'ERROR' AND trace_id <> '' AND span_id <> ''
    AND abs(epoch_us(s.received_at) - epoch_us(l.received_at)) <= 3600000000
