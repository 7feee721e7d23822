SELECT *, n_reports / sum(n_reports) OVER (PARTITION BY crime_id) AS share
FROM (SELECT crime_id_fk AS crime_id, isodow(date_occured)::INT AS weekday_no,
             if(date_occured::TIME = TIME '00:00:00', -1, hour(date_occured))::INT AS hour_of_day, count(*) AS n_reports
      FROM stored_crime_report JOIN stored_report ON report_id_fk = report_id_pk
      WHERE date_occured IS NOT NULL GROUP BY ALL)
