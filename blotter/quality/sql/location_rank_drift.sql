WITH download AS (FROM incident_extract), cleansed AS ({{cleansed}})
SELECT location_id_pk, held.location_name AS stored_name, incoming.location_name AS incoming_name,
       count(report_id_pk) AS n_reports, count(report_id_pk) - count(dr_no) AS n_stranded
FROM stored_location AS held
JOIN ({{ranked_locations}}) AS incoming USING (location_id_pk)
LEFT JOIN stored_report ON location_id_fk = location_id_pk
LEFT JOIN (SELECT DISTINCT dr_no FROM download) ON dr_no = report_id_pk
WHERE held.location_name IS DISTINCT FROM incoming.location_name
GROUP BY ALL
