SELECT location_id_pk AS location_id, min(location_id_pk) OVER (PARTITION BY location_name) AS kept_id, location_name,
       (SELECT count(*) FROM stored_report WHERE location_id_fk = location_id_pk) AS n_reports
FROM stored_location
WHERE location_name IS NOT NULL
QUALIFY location_id != kept_id
