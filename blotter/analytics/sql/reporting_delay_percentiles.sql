WITH delays AS (
    SELECT area_id_fk AS area_id, year(date_reported)::INT AS year_reported,
           (date_reported - date_occured::DATE)::INT AS delay
    FROM stored_report WHERE delay >= 0)
SELECT area_id, year_reported, n_reports, mean_days, days[(50 * n_reports + 99) // 100] AS p50_days,
       days[(90 * n_reports + 99) // 100] AS p90_days, days[(99 * n_reports + 99) // 100] AS p99_days,
       days[n_reports] AS max_days
FROM (SELECT area_id, year_reported, count(*) AS n_reports, avg(delay) AS mean_days, list(delay ORDER BY delay) AS days
      FROM delays GROUP BY ALL)
