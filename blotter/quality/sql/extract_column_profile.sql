WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (lat + 0.0 AS lat, lon + 0.0 AS lon) FROM incident_extract))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null, count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE incident_extract) LEFT JOIN counts USING (column_name)
GROUP BY ALL
