resources AS (
    SELECT line_id, signal, unnest(json_extract(raw_line, '$.resource' || envelope)::JSON[]) AS resource, envelope
    FROM (
        SELECT line_id, {{file_signal}} AS signal, CASE WHEN {{is_object}} THEN raw_line END AS raw_line,
            MAP {'traces': 'Spans', 'logs': 'Logs', 'metrics': 'Metrics'}[signal] AS envelope
        FROM otlp_lines
    )
), scopes AS (
    SELECT line_id, signal, unnest(json_extract(resource, '$.scope' || envelope)::JSON[]) AS scope,
        [
            a ->> '$.value.stringValue' FOR a IN json_extract(resource, '$.resource.attributes[*]')
            IF (a ->> 'key') = 'service.name'
        ][-1] AS service_name
    FROM resources
), records AS (
    SELECT line_id, signal, service_name, scope ->> '$.scope.name' AS scope_name,
        unnest((scope -> MAP {'traces': 'spans', 'logs': 'logRecords', 'metrics': 'metrics'}[signal])::JSON[]) AS r
    FROM scopes
), raw_spans AS (
    SELECT *, (r ->> 'startTimeUnixNano')::BIGINT AS ts_ns FROM records WHERE signal = 'traces' AND ts_ns <> 0
), raw_logs AS (
    SELECT *, coalesce(nullif((r ->> 'timeUnixNano')::BIGINT, 0), (r ->> 'observedTimeUnixNano')::BIGINT) AS ts_ns
    FROM records
    WHERE signal = 'logs' AND ts_ns <> 0
), raw_points AS (
    SELECT *, coalesce(r ->> 'name', '') AS metric_name, (p ->> 'timeUnixNano')::BIGINT AS ts_ns,
        coalesce(((r -> wire_type) ->> 'aggregationTemporality')::INT, 0) AS temporality,
        coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort([
            {
                'key': a ->> 'key',
                'value': coalesce(a ->> '$.value.stringValue', a ->> '$.value.intValue', a ->> '$.value.boolValue')
            }
            FOR a, i IN json_extract(p, '$.attributes[*]')
            IF NOT list_contains((p ->> '$.attributes[*].key')[i + 1:], a ->> 'key')
        ])], ','), '') AS labels
    FROM (
        SELECT *, unnest(json_extract(r -> wire_type, '$.dataPoints[*]')) AS p
        FROM (SELECT *, unnest(json_keys(r)) AS wire_type FROM records WHERE signal = 'metrics')
    )
    WHERE ts_ns <> 0
)
