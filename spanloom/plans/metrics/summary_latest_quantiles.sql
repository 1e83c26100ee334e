WITH newest AS (
    SELECT *
    FROM metrics_summary
    WHERE len(quantiles) > 0
    QUALIFY row_number() OVER (
        PARTITION BY metric_name, service_name, {{series_maps}}
        ORDER BY ts_ns DESC, obs_count DESC, quantiles DESC
    ) = 1
)
SELECT metric_name, service_name, {{series_labels}}, ts_ns, unnest(quantiles, recursive := true) FROM newest
