SELECT *, CASE WHEN len(f) != 24 THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
FROM (
    SELECT *, string_split(replace(lower({{csv_header}}), ' ', '_'), ',')[[
        i FOR i IN [1, 5, 7, 9, 12, 14, 18, 19, 20, 21, 23, 24]
        IF len(f) = 24 AND f[i] IS NOT NULL AND NOT CASE
            WHEN i >= 23 THEN regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            WHEN NOT regexp_full_match(f[i], '[+-]?\d+') THEN false
            WHEN i = 9 THEN try_cast(f[i] AS INT) IS NOT NULL
            ELSE try_cast(f[i] AS BIGINT) IS NOT NULL END][1]] AS bad_column
    FROM ({{csv_fields}}))
