WITH reports AS (
    SELECT report_id_pk, area_id_fk AS area_id, year(date_occured)::INT AS year_occured,
           count(*) OVER (PARTITION BY area_id_fk, year(date_occured)) AS n_all
    FROM stored_report WHERE area_id_fk IS NOT NULL AND date_occured IS NOT NULL),
counts AS (
    SELECT area_id, year_occured, crime_id_fk AS crime_id, n_all, count(*) AS n_reports
    FROM reports JOIN stored_crime_report ON report_id_fk = report_id_pk GROUP BY ALL)
SELECT area_id, year_occured,
       (row_number() OVER (PARTITION BY area_id, year_occured ORDER BY n_reports DESC, crime_id))::INT AS place,
       crime_id, crime_desc, n_reports, n_reports / n_all AS share
FROM counts LEFT JOIN stored_crime ON crime_id = crime_id_pk
QUALIFY place <= 5
