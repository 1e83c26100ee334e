WITH activity AS (
    SELECT DISTINCT span_attributes['user.id'] AS user_id, trace_id, span_id, ts_ns FROM spans WHERE user_id != ''
), gaps AS (
    SELECT *, ts_ns::HUGEINT - lag(ts_ns) OVER (PARTITION BY user_id ORDER BY ts_ns) AS idle FROM activity
), assigned AS (
    SELECT *, max(if(idle <= 1800000000000, NULL, ts_ns)) OVER (PARTITION BY user_id ORDER BY ts_ns) AS start_ns
    FROM gaps
), per_trace AS (
    SELECT user_id, start_ns, nullif(trace_id, '') AS trace, max(ts_ns) AS last_ns, count(*) AS span_count
    FROM assigned
    GROUP BY ALL
), logged AS (
    SELECT trace_id AS trace, count(*) AS error_logs FROM log_records WHERE upper(severity_text) = 'ERROR' GROUP BY ALL
), failed AS (
    SELECT DISTINCT trace_id AS trace, true AS has_failed FROM spans WHERE status_code = 'STATUS_CODE_ERROR'
)
SELECT user_id, start_ns, max(last_ns) AS last_ns, sum(span_count)::BIGINT AS span_count,
    coalesce(list(trace ORDER BY trace) FILTER (trace IS NOT NULL), []) AS trace_ids,
    count(has_failed) AS failed_traces, coalesce(sum(error_logs), 0)::BIGINT AS error_logs
FROM per_trace LEFT JOIN logged USING (trace) LEFT JOIN failed USING (trace)
GROUP BY user_id, start_ns
