WITH RECURSIVE filed AS (
    FROM stored_report JOIN stored_crime_report ON report_id_fk = report_id_pk
    WHERE date_occured IS NOT NULL AND {{is_known_point}}),
matches AS MATERIALIZED (
    SELECT DISTINCT a.report_id_pk AS one, b.report_id_pk AS other
    FROM filed AS a JOIN filed AS b USING (latitude, longitude, crime_id_fk)
    WHERE a.victim_age IS NOT DISTINCT FROM b.victim_age AND a.victim_sex IS NOT DISTINCT FROM b.victim_sex
      AND a.victim_decent IS NOT DISTINCT FROM b.victim_decent AND a.report_id_pk != b.report_id_pk
      AND b.date_occured BETWEEN a.date_occured - INTERVAL 30 MINUTE AND a.date_occured + INTERVAL 30 MINUTE),
reached AS (
    SELECT DISTINCT one AS report_id_pk, one AS member FROM matches
    UNION SELECT report_id_pk, other FROM reached JOIN matches ON member = one)
SELECT report_id_pk, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
