buckets AS (
    SELECT g, bounds, i, sum(n) AS n, sum(sum(n)) OVER (PARTITION BY g, bounds ORDER BY i) AS running,
        sum(sum(n)) OVER (PARTITION BY g, bounds) AS total
    FROM (SELECT g, bounds, unnest(counts) AS n, generate_subscripts(counts, 1) AS i FROM grouped)
    WHERE len(bounds) > 0
    GROUP BY g, bounds, i
), reached AS (
    SELECT *, CASE WHEN i = 1 THEN 0 ELSE bounds[i - 1] END AS low,
        CASE WHEN i > len(bounds) THEN bounds[-1]
            ELSE low + (bounds[i] - low) * (percent * total / 100 - (running - n)) / n
        END AS value
    FROM (SELECT *, unnest([50, 95, 99]) AS percent FROM buckets WHERE total > 0)
    WHERE 100 * running >= percent * total
), percentiles AS (
    SELECT g, bounds AS explicit_bounds, total::BIGINT AS total,
        arg_min(value, i) FILTER (percent = 50) AS p50,
        arg_min(value, i) FILTER (percent = 95) AS p95,
        arg_min(value, i) FILTER (percent = 99) AS p99
    FROM reached
    GROUP BY ALL
)
