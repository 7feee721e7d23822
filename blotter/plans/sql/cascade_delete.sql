WITH requests AS (FROM key_requests WHERE action = 'delete'),
parents AS (
    SELECT 'area' AS table_name, area_id_pk::VARCHAR AS row_key
    FROM stored_area SEMI JOIN requests ON area_id = area_id_pk
    UNION ALL
    SELECT 'premisis', premisis_id_pk::VARCHAR FROM stored_premisis SEMI JOIN requests ON premisis_id = premisis_id_pk
    UNION ALL
    SELECT 'weapon', weapon_id_pk::VARCHAR FROM stored_weapon SEMI JOIN requests ON weapon_id = weapon_id_pk
    UNION ALL
    SELECT 'status', status_code FROM stored_status SEMI JOIN requests USING (status_code)
    UNION ALL
    SELECT 'crime', crime_id_pk::VARCHAR FROM stored_crime SEMI JOIN requests ON crime_id = crime_id_pk
    UNION ALL
    SELECT 'location', location_id_pk::VARCHAR FROM stored_location SEMI JOIN requests ON location_id = location_id_pk),
reports AS (
    SELECT report_id_pk, if(report_id_pk IN (SELECT report_id FROM requests), 'requested', 'cascade') AS cause
    FROM stored_report
    WHERE report_id_pk IN (SELECT report_id FROM requests)
       OR area_id_fk::VARCHAR IN (SELECT row_key FROM parents WHERE table_name = 'area')
       OR premisis_id_fk::VARCHAR IN (SELECT row_key FROM parents WHERE table_name = 'premisis')
       OR weapon_id_fk::VARCHAR IN (SELECT row_key FROM parents WHERE table_name = 'weapon')
       OR status_code IN (SELECT row_key FROM parents WHERE table_name = 'status')
       OR location_id_fk::VARCHAR IN (SELECT row_key FROM parents WHERE table_name = 'location'))
SELECT *, 'requested' AS cause FROM parents
UNION ALL SELECT 'report', report_id_pk::VARCHAR, cause FROM reports
UNION ALL
SELECT DISTINCT 'crime_report', report_id_fk || ':' || crime_id_fk, 'cascade'
FROM stored_crime_report
WHERE report_id_fk IN (SELECT report_id_pk FROM reports)
   OR crime_id_fk::VARCHAR IN (SELECT row_key FROM parents WHERE table_name = 'crime')
