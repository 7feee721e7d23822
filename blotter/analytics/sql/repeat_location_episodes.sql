WITH marked AS (
    SELECT *, date_occured > lag(date_occured) OVER (PARTITION BY location_id_fk ORDER BY date_occured)
                             + INTERVAL 168 HOUR AS starts
    FROM stored_report WHERE location_id_fk IS NOT NULL AND date_occured IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY location_id_fk ORDER BY date_occured) AS episode FROM marked)
SELECT location_id_fk AS location_id, min(date_occured) AS started_at, max(date_occured) AS ended_at, location_name,
       count(*) AS n_reports, count(weapon_id_fk) AS n_armed
FROM numbered LEFT JOIN stored_location ON location_id_fk = location_id_pk
GROUP BY location_id_fk, location_name, episode
HAVING count(*) > 1
