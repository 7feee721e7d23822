WITH names AS (SELECT unnest(range(1, 25))::INT AS field_no, unnest(string_split({{csv_header}}, ',')) AS column_name),
cells AS (
    SELECT *, CASE WHEN value IS NULL THEN 'empty' WHEN regexp_full_match(value, '-?\d+') THEN 'whole'
                   WHEN regexp_full_match(value, '-?\d+\.\d+') THEN 'decimal' ELSE 'text' END AS kind
    FROM (SELECT unnest(range(1, 25))::INT AS field_no, unnest(f) AS value FROM ({{csv_fields}}) WHERE len(f) = 24))
SELECT field_no, column_name,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'whole') AS n_whole,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text,
       count(*) FILTER (kind = 'whole' AND value LIKE '0_%') AS n_leading_zero,
       CASE WHEN n_text > 0 OR count(value) = 0 THEN 'string'
            WHEN n_decimal > 0 OR count(try_cast(value AS BIGINT)) < n_whole THEN 'double'
            WHEN count(try_cast(value AS INT)) = n_whole THEN 'int'
            ELSE 'bigint' END AS inferred_type
FROM names LEFT JOIN cells USING (field_no)
GROUP BY field_no, column_name
