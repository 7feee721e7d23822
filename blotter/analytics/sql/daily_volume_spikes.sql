WITH counts AS (
    SELECT area_id_fk AS area_id, date_occured::DATE AS day_occured, count(*) AS n_reports
    FROM stored_report WHERE area_id_fk IS NOT NULL AND date_occured IS NOT NULL GROUP BY ALL)
SELECT *, 28 * n_reports / nullif(n_before, 0) AS ratio
FROM (SELECT *, (SELECT coalesce(sum(n_reports), 0)::BIGINT FROM counts
                 WHERE area_id = today.area_id AND today.day_occured - day_occured BETWEEN 1 AND 28) AS n_before
      FROM counts AS today)
WHERE day_occured - (SELECT min(day_occured) FROM counts) >= 28 AND n_reports >= 3 AND 28 * n_reports >= 3 * n_before
