access_objects AS (
    SELECT *, CASE WHEN {{is_object}} THEN raw_line END AS j,
        CASE WHEN regexp_full_match(j ->> 'time_local', '\d\d?/\w{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
            THEN try_strptime(j ->> 'time_local', '%d/%b/%Y:%H:%M:%S %z')
        END AS ts
    FROM access_lines
), requests AS (
    SELECT * FROM access_objects WHERE ts IS NOT NULL
)
