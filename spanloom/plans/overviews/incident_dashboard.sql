WITH period AS (
    SELECT TIMESTAMPTZ '2025-06-04 08:10:00Z' AS first_instant, TIMESTAMPTZ '2025-06-04 11:40:00Z' AS end_instant
), own_spans AS (
    SELECT *, (status_code = 'STATUS_CODE_ERROR')::INT AS failed
    FROM spans, period
    WHERE ts >= first_instant AND ts < end_instant
), counts AS (
    SELECT 'error_rate' AS tile, sum(failed) AS failed, count(*) AS n FROM own_spans
    UNION ALL BY NAME
    SELECT 'error_trend' AS tile, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, service_name,
        sum(failed) AS failed, count(*) AS n
    FROM own_spans
    GROUP BY ALL
), operations AS (
    SELECT service_name, span_name AS detail, sum(duration_ns) AS busy, count(*) AS n,
        ((2 * busy + 10000 * n) // (20000 * n))::BIGINT AS hundredths
    FROM own_spans
    GROUP BY service_name, span_name
), tiles AS (
    SELECT 'requests' AS tile, count(*)::DOUBLE AS figure, format('{:,}', count(*)) AS label FROM own_spans
    UNION ALL BY NAME
    SELECT tile, bucket_start, service_name, failed / n AS figure,
        ((2000 * failed + n) // (2 * n))::BIGINT AS per_mille,
        format('{}.{}%', per_mille // 10, per_mille % 10) AS label
    FROM counts
    UNION ALL BY NAME
    SELECT 'slowest' AS tile, service_name, detail, busy / n / 1e6 AS figure,
        format('{:,}.{:02d} ms', hundredths // 100, hundredths % 100) AS label,
        row_number() OVER (ORDER BY busy // n DESC, busy % n / n DESC, service_name NULLS FIRST, detail) AS place
    FROM operations
    UNION ALL BY NAME
    SELECT 'error_logs' AS tile, service_name, ts, severity_text, body AS detail,
        row_number() OVER (ORDER BY ts DESC, service_name NULLS FIRST, body NULLS FIRST, severity_text) AS place
    FROM log_records, period
    WHERE ts >= first_instant AND ts < end_instant AND upper(severity_text) = 'ERROR'
)
SELECT tile, bucket_start, service_name, place, ts, severity_text, detail, figure, label FROM tiles
