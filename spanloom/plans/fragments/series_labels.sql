coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(resource_attributes))], ','), '')
        AS resource_labels,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(point_attributes))], ','), '')
        AS point_labels
