WITH changes AS (
    SELECT DISTINCT change_id, load_no,
           COLUMNS(['area', 'crm_cd', 'premis_cd', 'weapon_used_cd', 'status', 'vict_sex', 'vict_descent'])::VARCHAR
    FROM incident_feed),
cells AS (
    FROM changes UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (change_id, load_no))))),
counts AS (
    SELECT loads.load_no, column_name, value,
           count(*) FILTER (cells.load_no = loads.load_no) AS n, count(*) - n AS n_earlier
    FROM (SELECT DISTINCT load_no FROM changes) loads JOIN cells ON cells.load_no <= loads.load_no
    GROUP BY loads.load_no, column_name, value),
shares AS (
    SELECT *, n / sum(n) OVER mix - n_earlier / nullif(sum(n_earlier) OVER mix, 0) AS difference
    FROM counts WINDOW mix AS (PARTITION BY load_no, column_name))
SELECT load_no, column_name, sum(n)::BIGINT AS n_changes, count(*) FILTER (n_earlier = 0) AS n_new_values,
       sum(abs(difference)) / 2 AS drift
FROM shares
GROUP BY ALL
