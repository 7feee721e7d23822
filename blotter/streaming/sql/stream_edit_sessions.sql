WITH marked AS (
    SELECT *, published_at > lag(published_at) OVER (PARTITION BY dr_no ORDER BY published_at)
                             + INTERVAL 30 MINUTE AS starts
    FROM (SELECT DISTINCT change_id, dr_no, published_at FROM incident_feed WHERE dr_no IS NOT NULL)),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY dr_no ORDER BY published_at) AS burst FROM marked)
SELECT dr_no, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS n_changes,
       max(change_id) AS newest_change
FROM numbered
GROUP BY dr_no, burst
HAVING count(*) > 1
