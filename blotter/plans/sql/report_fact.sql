WITH download AS (FROM incident_extract), cleansed AS ({{cleansed}})
SELECT report_id_pk, date_reported, date_occured, victim_age, victim_sex, victim_decent, area_id_fk, premisis_id_fk,
       weapon_id_fk, location_id_pk AS location_id_fk, status_code, latitude, longitude, n_rows
FROM ({{greatest_reports}})
JOIN (SELECT dr_no, count(*) AS n_rows FROM download GROUP BY ALL) USING (dr_no)
LEFT JOIN ({{ranked_locations}}) USING (location_name)
