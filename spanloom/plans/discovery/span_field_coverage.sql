WITH fields AS (
    SELECT service_name, unnest(map_entries(MAP {
        'span_attributes.http.route': span_attributes['http.route'],
        'span_attributes.http.status_code': span_attributes['http.status_code'],
        'span_attributes.app.order.amount': span_attributes['app.order.amount'],
        'resource_attributes.service.version': resource_attributes['service.version']
    })) AS e
    FROM spans
)
SELECT service_name, e.key AS field_name, count(e.value) AS rows_with_key, count(e.value) / count(*) AS coverage,
    count(DISTINCT e.value) AS distinct_values,
    avg(regexp_full_match(e.value, {{plain_decimal}})::INT) AS numeric_share
FROM fields
GROUP BY ALL
