-- Common table expressions for applying the loads in `download` one after another.
cleansed AS ({{cleansed}}),
winners AS (
    SELECT * FROM ({{named_reports}})
    QUALIFY row_number() OVER (PARTITION BY load_no, dr_no ORDER BY change_id DESC) = 1),
added_reports AS (
    SELECT dr_no, min(load_no) AS load_no FROM winners ANTI JOIN stored_report USING (report_id_pk) GROUP BY ALL),
added_locations AS (
    SELECT location_name, min(load_no) AS load_no
    FROM cleansed ANTI JOIN stored_location USING (location_name)
    WHERE location_name IS NOT NULL GROUP BY ALL),
added_links AS (
    SELECT DISTINCT load_no, report_id_fk, crime_id_fk
    FROM (SELECT load_no, dr_no AS report_id_fk, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS crime_id_fk
          FROM winners)
    SEMI JOIN (SELECT load_no, crm_cd AS crime_id_fk FROM cleansed) USING (load_no, crime_id_fk)
    ANTI JOIN stored_crime_report USING (report_id_fk)
    QUALIFY load_no = min(load_no) OVER (PARTITION BY report_id_fk)),
loads AS (
    SELECT load_no, count(DISTINCT change_id) AS n_changes,
           count(DISTINCT change_id) FILTER ({{is_too_long}}) AS n_too_long
    FROM incident_feed GROUP BY ALL)
