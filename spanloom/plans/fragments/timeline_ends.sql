list_sort(list(anchor_ns))[count(*) // 20 + 1] AS lo, list_sort(list(anchor_ns))[19 * count(*) // 20 + 1] AS hi
