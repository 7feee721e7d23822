SELECT *, if(dr_no IN (SELECT report_id_pk FROM stored_report)
             OR EXISTS (FROM incident_feed WHERE dr_no = repeats.dr_no AND load_no < repeats.load_no),
             'double_update', 'double_insert') AS failure
FROM (SELECT load_no, dr_no, count(DISTINCT change_id) AS n_changes, max(change_id) AS newest_change
      FROM incident_feed WHERE dr_no IS NOT NULL GROUP BY ALL HAVING n_changes > 1) AS repeats
