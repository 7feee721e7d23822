WITH download AS (FROM incident_feed),
cleansed AS ({{cleansed}}),
sides AS (
    SELECT report_id_pk, {{report_values}}, change_id FROM ({{newest_reports}})
    UNION ALL SELECT *, NULL FROM ({{stored_named_reports}})),
fields AS (
    FROM (SELECT report_id_pk, change_id, COLUMNS(* EXCLUDE (report_id_pk, change_id))::VARCHAR
          FROM (SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM sides))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({{report_values}})))
SELECT report_id_pk, column_name, staged.change_id,
       CASE WHEN held.value IS NULL THEN 'filled' WHEN staged.value IS NULL THEN 'cleared' ELSE 'altered' END AS kind,
       held.value AS old_value, staged.value AS new_value
FROM fields AS held JOIN fields AS staged USING (report_id_pk, column_name)
WHERE held.change_id IS NULL AND staged.change_id IS NOT NULL AND held.value IS DISTINCT FROM staged.value
