WITH {{payload_records}}
SELECT line_id, metric_name, service_name, ts_ns, labels, wire_type AS metric_type, r ->> 'unit' AS metric_unit,
    coalesce(p ->> 'asDouble', p ->> 'asInt')::DOUBLE AS metric_value,
    CASE WHEN wire_type = 'sum' THEN temporality END AS temporality,
    CASE WHEN wire_type = 'sum' THEN coalesce((r ->> '$.sum.isMonotonic')::BOOLEAN, false) END AS is_monotonic
FROM raw_points
WHERE wire_type IN ('gauge', 'sum')
