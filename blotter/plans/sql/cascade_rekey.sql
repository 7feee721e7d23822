WITH keys AS (
    SELECT 'report' AS kind, report_id_pk AS key FROM stored_report
    UNION ALL SELECT 'location', location_id_pk FROM stored_location
    UNION ALL SELECT 'crime', crime_id_pk FROM stored_crime),
asked AS (
    FROM (SELECT request_id, unnest(['report', 'location', 'crime']) AS kind,
                 unnest([report_id, location_id, crime_id]) AS old_key,
                 unnest([new_report_id, new_location_id, new_crime_id]) AS new_key
          FROM key_requests WHERE action = 'rekey')
    WHERE old_key IS NOT NULL AND new_key IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY kind, old_key)),
allowed AS (
    FROM (FROM asked QUALIFY count(*) OVER (PARTITION BY kind, new_key) = 1) AS lone
    SEMI JOIN keys AS old_keys ON old_keys.kind = lone.kind AND old_keys.key = old_key
    ANTI JOIN keys AS new_keys ON new_keys.kind = lone.kind AND new_keys.key = new_key),
reports AS (
    SELECT report_id_pk AS old_report_id, coalesce(report.new_key, report_id_pk) AS report_id_pk,
           coalesce(place.new_key, location_id_fk) AS location_id_fk
    FROM stored_report
    LEFT JOIN allowed AS report ON report.kind = 'report' AND report.old_key = report_id_pk
    LEFT JOIN allowed AS place ON place.kind = 'location' AND place.old_key = location_id_fk),
links AS (
    SELECT coalesce(report.new_key, report_id_fk) AS report_id_fk, coalesce(crime.new_key, crime_id_fk) AS crime_id_fk
    FROM stored_crime_report
    LEFT JOIN allowed AS report ON report.kind = 'report' AND report.old_key = report_id_fk
    LEFT JOIN allowed AS crime ON crime.kind = 'crime' AND crime.old_key = crime_id_fk)
SELECT reports.*, coalesce(crime_ids, '') AS crime_ids
FROM reports LEFT JOIN ({{crime_id_lists}}) USING (report_id_pk)
