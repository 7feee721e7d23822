WITH pairs(determinant, dependent) AS (
    VALUES ('area', 'area_name'), ('area_name', 'area'), ('crm_cd', 'crm_cd_desc'), ('premis_cd', 'premis_desc'),
           ('weapon_used_cd', 'weapon_desc'), ('status', 'status_desc'), ('crm_cd_1', 'crm_cd'),
           ('location', 'area'), ('location', 'lat'), ('location', 'lon')),
cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (lat + 0.0 AS lat, lon + 0.0 AS lon) FROM incident_extract))
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))),
counts AS (
    SELECT determinant, dependent, given.value, seen.value AS other, count(*) AS n
    FROM pairs
    JOIN cells AS given ON given.column_name = determinant
    JOIN cells AS seen ON seen.column_name = dependent AND seen.row_no = given.row_no
    GROUP BY ALL),
per_value AS (
    SELECT determinant, dependent, value, count(*) AS kinds, sum(n) - max(n) AS outvoted FROM counts GROUP BY ALL)
SELECT determinant, dependent, count(value) AS n_values, count(*) FILTER (kinds > 1) AS n_violating,
       coalesce(sum(outvoted), 0)::BIGINT AS rows_to_fix, count(*) FILTER (kinds > 1) = 0 AS holds
FROM pairs LEFT JOIN per_value USING (determinant, dependent)
GROUP BY ALL
