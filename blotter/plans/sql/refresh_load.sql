WITH download AS (FROM incident_extract WHERE NOT {{is_too_long}}),
cleansed AS ({{cleansed}}),
winners AS ({{greatest_reports}}),
reports AS (
    SELECT report_id_pk, {{report_values}},
           if(report_id_pk IN (SELECT report_id_pk FROM stored_report), 'matched', 'inserted') AS action
    FROM winners
    UNION ALL SELECT *, 'kept' FROM ({{stored_named_reports}}) ANTI JOIN winners USING (report_id_pk)),
links AS (
    SELECT * FROM stored_crime_report
    UNION ALL
    SELECT DISTINCT * FROM (SELECT dr_no, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS code FROM winners)
    WHERE code IN (SELECT crm_cd FROM download) AND dr_no NOT IN (SELECT report_id_fk FROM stored_crime_report))
SELECT report_id_pk, {{report_values}}, coalesce(crime_ids, '') AS crime_ids, action
FROM reports LEFT JOIN ({{crime_id_lists}}) USING (report_id_pk)
