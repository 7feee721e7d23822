WITH download AS (FROM incident_extract WHERE dr_no IS NOT NULL)
SELECT parent_table, missing_key, count(DISTINCT dr_no) AS n_reports, min(dr_no) AS first_report
FROM (SELECT table_name AS parent_table, code AS missing_key, dr_no FROM ({{unknown_codes}})
      UNION ALL
      SELECT 'location', location_name, dr_no FROM ({{cleansed}}) ANTI JOIN stored_location USING (location_name))
WHERE missing_key IS NOT NULL
GROUP BY ALL
