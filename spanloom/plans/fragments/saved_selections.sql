source_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT 'spans' AS source_table, ts, ts_ns, NULL AS metric, to_json(t) AS j FROM spans t
        UNION ALL SELECT 'log_records', ts, ts_ns, NULL, to_json(t) FROM log_records t
        UNION ALL SELECT 'metrics_gauge', ts, ts_ns, metric_name, to_json(t) FROM metrics_gauge t
        UNION ALL SELECT 'metrics_sum', ts, ts_ns, metric_name, to_json(t) FROM metrics_sum t
    )
), terms AS (
    SELECT series_id, source_table, unnest(filter_terms, recursive := true) FROM saved_series
), tested AS (
    SELECT series_id, row_no, clause_no, test_op, negated,
        j ->> ('/' || regexp_replace(field_name, '\.', '/')) AS stored,
        CASE WHEN field_name = 'severity_text' THEN upper(stored) ELSE stored END AS have,
        CASE WHEN field_name = 'severity_text' THEN upper(operand) ELSE operand END AS want
    FROM terms JOIN source_rows USING (source_table)
), refused AS (
    SELECT series_id, row_no
    FROM tested
    GROUP BY series_id, row_no, clause_no
    HAVING NOT bool_or(negated <> coalesce(CASE test_op
        WHEN 'equals' THEN have = want
        WHEN 'phrase' THEN contains(have, want)
        WHEN 'wildcard' THEN regexp_full_match(have, replace(regexp_escape(want), '\*', '.*'), 's')
        WHEN 'greater' THEN regexp_full_match(have, {{plain_decimal}})
            AND try_cast(have AS DOUBLE) > try_cast(want AS DOUBLE)
    END, false))
), selected AS (
    SELECT s.series_id, ts, ts_ns, '/' || regexp_replace(field_name, '\.', '/') AS pointer, j ->> pointer AS text,
        CASE WHEN (json_type(j -> pointer) <> 'VARCHAR' OR regexp_full_match(text, {{plain_decimal}}))
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
        END AS number,
        coalesce(array_to_string(
            [coalesce(j ->> ('/' || regexp_replace(f, '\.', '/')), '(none)') FOR f IN group_fields], '|'
        ), '') AS group_label
    FROM saved_series s
    JOIN source_rows r USING (source_table)
    ANTI JOIN refused x ON x.series_id = s.series_id AND x.row_no = r.row_no
    WHERE s.metric_name IS NULL OR s.metric_name = r.metric
)
