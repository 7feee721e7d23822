WITH entries AS (
    SELECT table_name, code AS row_key, description AS label FROM ({{stored_code_lists}})
    UNION ALL SELECT 'location', location_id_pk::VARCHAR, location_name FROM stored_location),
used AS (
    SELECT unnest(['area', 'premisis', 'weapon', 'location']) AS table_name,
           unnest([area_id_fk, premisis_id_fk, weapon_id_fk, location_id_fk])::VARCHAR AS row_key
    FROM stored_report
    UNION SELECT 'status', status_code FROM stored_report
    UNION SELECT 'crime', crime_id_fk::VARCHAR FROM stored_crime_report)
SELECT * FROM entries ANTI JOIN used USING (table_name, row_key)
