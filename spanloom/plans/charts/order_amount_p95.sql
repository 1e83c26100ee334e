WITH amounts AS (
    SELECT span_attributes['app.order.amount'] AS text, regexp_full_match(text, {{plain_decimal}}) AS is_usable
    FROM spans
    WHERE service_name = 'checkout'
)
SELECT count(*) FILTER (is_usable) AS usable, count(*) FILTER (NOT is_usable) AS skipped,
    quantile_cont(CASE WHEN is_usable THEN text::DOUBLE END, 0.95) AS p95_amount
FROM amounts
