WITH {{anchored_lines}}, ends AS (SELECT {{timeline_ends}} FROM anchored)
SELECT signal_name, count(*) AS payloads, count(*) FILTER (anchor_ns NOT BETWEEN lo AND hi) AS strays,
    lo AS start_ns, hi AS end_ns, hi - lo AS length_ns
FROM (SELECT *, (SELECT lo FROM ends) AS lo, (SELECT hi FROM ends) AS hi FROM anchored)
GROUP BY signal_name, lo, hi
