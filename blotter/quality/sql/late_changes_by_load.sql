SELECT load_no, count(*) AS n_rows, count(DISTINCT change_id) AS n_changes,
       count(DISTINCT change_id) FILTER (change_id < newest_before) AS n_late,
       count(DISTINCT dr_no) AS n_reports, count(DISTINCT dr_no) FILTER (own_newest < own_before) AS n_set_back
FROM (SELECT *,
             max(change_id) OVER (ORDER BY load_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
             max(change_id) OVER (PARTITION BY dr_no, load_no) AS own_newest,
             max(change_id) OVER (PARTITION BY dr_no ORDER BY load_no
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_before
      FROM incident_feed)
GROUP BY ALL
