WITH download AS (FROM incident_feed),
cleansed AS ({{cleansed}}),
places AS (
    SELECT was, staged, coalesce(staged, was) AS now
    FROM (SELECT report_id_pk, coalesce(strftime(date_reported, '%Y-%m'), 'unknown') AS was FROM stored_report)
    FULL JOIN (SELECT report_id_pk, coalesce(strftime(date_reported, '%Y-%m'), 'unknown') AS staged
               FROM ({{newest_reports}})) USING (report_id_pk))
SELECT report_month,
       count(*) FILTER (was = report_month) AS rows_before,
       count(*) FILTER (was IS NULL) AS rows_inserted,
       count(*) FILTER (was != report_month) AS moved_in,
       count(*) FILTER (now != report_month) AS moved_out,
       count(*) FILTER (now = report_month) AS rows_after,
       count(staged) > 0 AS touched
FROM (SELECT *, unnest(list_distinct([was, now])) AS report_month FROM places)
GROUP BY ALL
