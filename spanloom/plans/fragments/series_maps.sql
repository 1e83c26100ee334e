list_sort(map_entries(resource_attributes)), list_sort(map_entries(point_attributes))
