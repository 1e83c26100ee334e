WITH totals AS (
    SELECT service_name, count(*) AS n, count(*) FILTER (status_code = 'STATUS_CODE_ERROR') AS failed,
        sum(duration_ns) AS busy,
        round(100 * sum(CASE WHEN regexp_full_match(span_attributes['app.order.amount'], {{plain_decimal}})
            THEN span_attributes['app.order.amount']::DECIMAL(38, 18)
        END))::BIGINT AS cents
    FROM spans
    WHERE service_name IS NOT NULL
    GROUP BY service_name
), rounded AS (
    SELECT *, least((length(n::VARCHAR) - 1) // 3, 3) AS steps, pow(1000, steps)::BIGINT AS unit,
        (20 * n + unit) // (2 * unit) AS tenths, (2000 * failed + n) // (2 * n) AS per_mille,
        ((2 * busy + 10000 * n) // (20000 * n))::BIGINT AS hundredths,
        ((busy + 500000000) // 1000000000)::BIGINT AS s
    FROM totals
)
SELECT service_name, format('{:,}', n) AS count_label,
    CASE WHEN n < 1000 THEN n::VARCHAR ELSE format('{}.{}{}', tenths // 10, tenths % 10, 'kmb'[steps]) END
        AS short_label,
    format('{}.{}%', per_mille // 10, per_mille % 10) AS error_label,
    format('{:,}.{:02d} ms', hundredths // 100, hundredths % 100) AS latency_label,
    format('{}:{:02d}:{:02d}', s // 3600, s // 60 % 60, s % 60) AS busy_label,
    format('{}${:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100) AS amount_label
FROM rounded
