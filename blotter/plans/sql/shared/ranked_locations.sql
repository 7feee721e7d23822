SELECT DISTINCT *
FROM (SELECT rank() OVER (ORDER BY location_name NULLS FIRST) AS location_id_pk, location_name FROM cleansed)
WHERE location_name IS NOT NULL
