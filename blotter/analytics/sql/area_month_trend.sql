WITH counts AS (
    SELECT area_id_fk AS area_id, date_trunc('month', date_occured)::DATE AS month_start, count(*) AS n
    FROM stored_report WHERE area_id_fk IS NOT NULL AND date_occured IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT area_id, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT area_id, min(month_start) OVER () AS earliest, max(month_start) OVER () AS latest
          FROM counts))
SELECT area_id, month_start, area_name, coalesce(n, 0) AS n_reports,
       (sum(n_reports) OVER (by_month ROWS 11 PRECEDING))::BIGINT AS n_last_12,
       lag(n_reports, 12) OVER by_month AS n_year_before,
       n_reports / nullif(n_year_before, 0) AS year_ratio
FROM calendar LEFT JOIN counts USING (area_id, month_start) LEFT JOIN stored_area ON area_id = area_id_pk
WINDOW by_month AS (PARTITION BY area_id ORDER BY month_start)
