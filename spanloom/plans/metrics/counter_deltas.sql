WITH {{sum_increases}}
SELECT metric_name, service_name, temporality, is_monotonic, {{series_labels}},
    ts_ns, metric_value, increase, increase / seconds AS per_second
FROM increases
