WITH download AS (FROM incident_feed),
cleansed AS ({{cleansed}}),
held AS ({{stored_named_reports}}),
staged AS (SELECT report_id_pk, {{report_values}} FROM ({{newest_reports}}))
SELECT *, 'inserted' AS action FROM staged ANTI JOIN held USING (report_id_pk)
UNION ALL SELECT *, 'kept' FROM held ANTI JOIN staged USING (report_id_pk)
UNION ALL SELECT *, 'unchanged' FROM (FROM staged INTERSECT FROM held)
UNION ALL SELECT *, 'updated' FROM (FROM staged EXCEPT FROM held) SEMI JOIN held USING (report_id_pk)
