-- The rows of `cleansed` that have a report number, with the report table's column names added.
SELECT *, dr_no AS report_id_pk, vict_age AS victim_age, vict_sex AS victim_sex, vict_descent AS victim_decent,
       area AS area_id_fk, premis_cd AS premisis_id_fk, weapon_used_cd AS weapon_id_fk, status AS status_code,
       lat AS latitude, lon AS longitude
FROM cleansed
WHERE dr_no IS NOT NULL
