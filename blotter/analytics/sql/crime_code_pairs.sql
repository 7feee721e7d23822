WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY crime_id_fk) AS n FROM (SELECT DISTINCT * FROM stored_crime_report))
SELECT *, n_both::DOUBLE * (SELECT count(DISTINCT report_id_fk) FROM links) / (n_a::DOUBLE * n_b) AS lift
FROM (SELECT a.crime_id_fk AS crime_a, b.crime_id_fk AS crime_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
      FROM links AS a JOIN links AS b ON a.report_id_fk = b.report_id_fk AND a.crime_id_fk < b.crime_id_fk
      GROUP BY ALL)
