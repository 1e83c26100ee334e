WITH {{histogram_intervals}}
SELECT metric_name, service_name, temporality, explicit_bounds, {{series_labels}},
    ts_ns, delta_counts, delta_sum, was_reset
FROM intervals
