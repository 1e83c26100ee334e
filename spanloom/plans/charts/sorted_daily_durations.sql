SELECT service_name, ts::DATE AS event_date, list_sort(list(duration_ns)) AS durations FROM spans GROUP BY ALL
