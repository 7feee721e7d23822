WITH names AS (SELECT DISTINCT {{location_name}} AS location_name FROM incident_extract WHERE location IS NOT NULL),
known AS (SELECT location_name, min(location_id_pk) AS id FROM stored_location GROUP BY ALL)
SELECT location_name,
       coalesce(id, (SELECT coalesce(max(location_id_pk), 0) FROM stored_location)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY location_name)) AS location_id_pk,
       id IS NULL AS is_new
FROM names LEFT JOIN known USING (location_name)
