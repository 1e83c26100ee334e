WITH {{payload_records}}
SELECT line_id, metric_name, service_name, ts_ns, labels, temporality,
    coalesce((p ->> 'count')::BIGINT, 0) AS obs_count, (p ->> 'sum')::DOUBLE AS obs_sum,
    coalesce((p ->> 'scale')::INT, 0) AS exp_scale, coalesce((p ->> 'zeroCount')::BIGINT, 0) AS zero_count,
    coalesce((p ->> '$.positive.offset')::INT, 0) AS positive_offset,
    (p ->> '$.positive.bucketCounts[*]')::BIGINT[] AS positive_counts,
    coalesce((p ->> '$.negative.offset')::INT, 0) AS negative_offset,
    (p ->> '$.negative.bucketCounts[*]')::BIGINT[] AS negative_counts
FROM raw_points
WHERE wire_type = 'exponentialHistogram'
