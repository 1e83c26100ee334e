WITH kept AS (
    SELECT *, struct_pack(metric_name, service_name, merged_scale) AS g,
        dense_rank() OVER (ORDER BY metric_name, service_name, temporality, {{series_maps}}) AS series
    FROM (
        SELECT *, min(exp_scale) OVER (PARTITION BY metric_name, service_name) AS merged_scale
        FROM metrics_exp_histogram
    )
    QUALIFY row_number() OVER (
        PARTITION BY metric_name, service_name, temporality, {{series_maps}}, ts_ns
        ORDER BY obs_count DESC, obs_sum DESC NULLS LAST, exp_scale DESC, zero_count DESC, positive_offset DESC,
            positive_counts DESC, negative_offset DESC, negative_counts DESC
    ) = 1
), points AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts_ns) AS step FROM kept
), cells AS (
    SELECT series, step, b.sign, floor(b.i / pow(2, exp_scale - merged_scale)) AS i, sum(b.n) AS n
    FROM (
        SELECT *, unnest(
            [{'sign': -1, 'i': negative_offset + k - 1, 'n': n} FOR n, k IN negative_counts]
            || [{'sign': 0, 'i': 0, 'n': zero_count}]
            || [{'sign': 1, 'i': positive_offset + k - 1, 'n': n} FOR n, k IN positive_counts]
        ) AS b
        FROM points
    )
    GROUP BY 1, 2, 3, 4
), changes AS (
    SELECT series, step, sign, i, coalesce(now.n, 0) AS own, own - coalesce(old.n, 0) AS rise,
        min(coalesce(now.n, 0) - coalesce(old.n, 0)) OVER (PARTITION BY series, step) < 0 AS fell
    FROM cells now FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM cells) old USING (series, step, sign, i)
), merged AS (
    SELECT g, sign, i,
        sum(CASE WHEN temporality = 1 THEN own WHEN step = 1 THEN 0 WHEN fell THEN own ELSE rise END) AS n
    FROM changes JOIN points USING (series, step)
    GROUP BY ALL
), buckets AS (
    SELECT *, sum(n) OVER (PARTITION BY g) AS total, sum(n) OVER (PARTITION BY g ORDER BY sign, sign * i) AS running,
        pow(2, pow(2, -g.merged_scale)) AS base,
        sign * pow(base, if(sign < 0, i + 1, i)) AS low, sign * pow(base, if(sign < 0, i, i + 1)) AS high
    FROM merged
), reached AS (
    SELECT *, CASE WHEN n > 0 AND 100 * running >= percent * total
        THEN low + (high - low) * (percent * total / 100 - (running - n)) / n
    END AS value
    FROM (SELECT *, unnest([50, 95, 99]) AS percent FROM buckets)
)
SELECT g.metric_name, g.service_name, g.merged_scale, total::BIGINT AS total,
    arg_min(value, running) FILTER (percent = 50) AS p50,
    arg_min(value, running) FILTER (percent = 95) AS p95,
    arg_min(value, running) FILTER (percent = 99) AS p99
FROM reached
GROUP BY ALL
