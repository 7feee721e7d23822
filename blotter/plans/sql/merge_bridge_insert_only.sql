WITH download AS (FROM incident_feed), cleansed AS ({{cleansed}})
SELECT DISTINCT *, false AS is_new FROM stored_crime_report
UNION ALL SELECT *, true FROM ({{newest_links}}) ANTI JOIN stored_crime_report USING (report_id_fk)
