WITH download AS (FROM incident_feed WHERE NOT {{is_too_long}}),
cleansed AS ({{cleansed}}),
winners AS ({{newest_reports}}),
reports AS (
    SELECT report_id_pk, {{report_values}}, change_id FROM winners
    UNION ALL SELECT *, NULL FROM ({{stored_named_reports}}) ANTI JOIN winners USING (report_id_pk)),
links AS (
    SELECT * FROM stored_crime_report
    UNION
    SELECT dr_no, code FROM (SELECT *, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS code FROM download)
    WHERE dr_no IS NOT NULL AND (code = crm_cd OR code IN (SELECT crime_id_pk FROM stored_crime)))
SELECT report_id_pk, {{report_values}}, coalesce(crime_ids, '') AS crime_ids, change_id
FROM reports LEFT JOIN ({{crime_id_lists}}) USING (report_id_pk)
