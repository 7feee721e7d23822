WITH download AS (FROM incident_feed WHERE NOT {{is_too_long}}),
{{deliveries}},
matched_reports AS (SELECT load_no FROM winners ANTI JOIN added_reports USING (load_no, dr_no))
SELECT load_no, n_changes, n_too_long AS n_set_aside,
       (SELECT count(*) FROM added_reports WHERE load_no = loads.load_no) AS reports_inserted,
       (SELECT count(*) FROM matched_reports WHERE load_no = loads.load_no) AS reports_matched,
       (SELECT count(*) FROM added_locations WHERE load_no = loads.load_no) AS locations_inserted,
       (SELECT count(*) FROM added_links WHERE load_no = loads.load_no) AS links_inserted
FROM loads
