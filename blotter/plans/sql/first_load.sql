WITH download AS (FROM incident_extract WHERE NOT {{is_too_long}}), cleansed AS ({{cleansed}})
SELECT table_name, code AS row_key, description AS label FROM ({{code_lists}})
UNION ALL SELECT 'location', location_id_pk::VARCHAR, location_name FROM ({{ranked_locations}})
UNION ALL SELECT DISTINCT 'report', dr_no::VARCHAR, NULL FROM download WHERE dr_no IS NOT NULL
