WITH download AS (FROM incident_feed), cleansed AS ({{cleansed}})
SELECT DISTINCT report_id_fk, crime_id_fk,
       CASE WHEN held.crime_id_fk IS NULL
            THEN if(report_id_fk IN (SELECT report_id_fk FROM stored_crime_report), 'late', 'new')
            WHEN staged.crime_id_fk IS NULL AND report_id_fk IN (SELECT dr_no FROM download) THEN 'stale'
            ELSE 'kept' END AS state
FROM stored_crime_report AS held FULL JOIN ({{newest_links}}) AS staged USING (report_id_fk, crime_id_fk)
