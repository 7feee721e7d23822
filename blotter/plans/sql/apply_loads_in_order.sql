WITH download AS (FROM incident_feed WHERE NOT {{is_too_long}}),
{{deliveries}},
reports AS (
    SELECT report_id_pk, {{report_values}}, load_no AS last_load
    FROM winners QUALIFY load_no = max(load_no) OVER (PARTITION BY dr_no)
    UNION ALL SELECT *, NULL FROM ({{stored_named_reports}}) ANTI JOIN winners USING (report_id_pk)),
links AS (SELECT * FROM stored_crime_report UNION ALL SELECT report_id_fk, crime_id_fk FROM added_links)
SELECT report_id_pk, {{report_values}}, coalesce(crime_ids, '') AS crime_ids, last_load
FROM reports LEFT JOIN ({{crime_id_lists}}) USING (report_id_pk)
