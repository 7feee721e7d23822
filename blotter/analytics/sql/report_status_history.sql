WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY change_id)
              - row_number() OVER (PARTITION BY dr_no, status ORDER BY change_id) AS run
    FROM (SELECT DISTINCT dr_no, change_id, status, published_at FROM incident_feed WHERE dr_no IS NOT NULL)),
periods AS (
    SELECT dr_no, status, run, min(change_id) AS opening, arg_min(published_at, change_id) AS valid_from,
           count(*) AS n_changes
    FROM changes GROUP BY ALL)
SELECT dr_no, (row_number() OVER in_order)::INT AS period_no, status, valid_from,
       lead(valid_from) OVER in_order AS valid_to, n_changes
FROM periods
WINDOW in_order AS (PARTITION BY dr_no ORDER BY opening)
