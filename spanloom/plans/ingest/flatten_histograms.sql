WITH {{payload_records}}
SELECT line_id, metric_name, service_name, ts_ns, labels, temporality,
    coalesce((p ->> 'count')::BIGINT, 0) AS obs_count, (p ->> 'sum')::DOUBLE AS obs_sum,
    (p ->> '$.explicitBounds[*]')::DOUBLE[] AS explicit_bounds,
    (p ->> '$.bucketCounts[*]')::BIGINT[] AS bucket_counts
FROM raw_points
WHERE wire_type = 'histogram'
