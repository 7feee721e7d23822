WITH download AS (FROM incident_feed WHERE load_no NOT IN (SELECT load_no FROM incident_feed WHERE {{is_too_long}})),
{{deliveries}}
SELECT load_no, n_changes, n_too_long AS n_invalid, n_too_long = 0 AS published,
       (SELECT count(*) FROM stored_report)
       + (SELECT count(*) FROM added_reports WHERE load_no <= loads.load_no) AS reports_after,
       (SELECT count(*) FROM stored_location)
       + (SELECT count(*) FROM added_locations WHERE load_no <= loads.load_no) AS locations_after,
       (SELECT count(*) FROM stored_crime_report)
       + (SELECT count(*) FROM added_links WHERE load_no <= loads.load_no) AS links_after
FROM loads
