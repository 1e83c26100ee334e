WITH {{stored_records}}
SELECT target_table, date_trunc('hour', make_timestamptz(ts_ns // 1000)) AS hour_start, count(*) AS row_count,
    max(ts_ns) AS last_ns
FROM stored
GROUP BY ALL
