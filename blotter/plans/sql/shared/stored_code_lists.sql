SELECT 'area' AS table_name, area_id_pk::VARCHAR AS code, area_name AS description FROM stored_area
UNION ALL SELECT 'premisis', premisis_id_pk::VARCHAR, premisis_desc FROM stored_premisis
UNION ALL SELECT 'weapon', weapon_id_pk::VARCHAR, weapon FROM stored_weapon
UNION ALL SELECT 'status', status_code, status_desc FROM stored_status
UNION ALL SELECT 'crime', crime_id_pk::VARCHAR, crime_desc FROM stored_crime
