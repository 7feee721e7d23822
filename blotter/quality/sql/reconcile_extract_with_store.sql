WITH download AS (FROM incident_extract),
cleansed AS ({{cleansed}}),
held AS ({{stored_named_reports}}),
brought AS (SELECT report_id_pk, {{report_values}} FROM ({{named_reports}}))
SELECT report_id_pk AS report_id, 'not_stored' AS finding FROM brought ANTI JOIN held USING (report_id_pk)
UNION SELECT report_id_pk, 'withdrawn' FROM held ANTI JOIN brought USING (report_id_pk)
UNION
SELECT report_id_pk, 'differs'
FROM held SEMI JOIN brought USING (report_id_pk) ANTI JOIN (FROM held INTERSECT FROM brought) USING (report_id_pk)
