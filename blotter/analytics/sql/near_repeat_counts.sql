WITH used AS MATERIALIZED (FROM stored_report WHERE date_occured IS NOT NULL AND {{is_known_point}}),
earlier AS (
    SELECT a.report_id_pk, count(*) AS n,
           first(b.report_id_pk ORDER BY b.date_occured DESC, b.report_id_pk) AS latest_forerunner
    FROM used AS a
    JOIN used AS b ON b.date_occured < a.date_occured AND b.date_occured >= a.date_occured - INTERVAL 168 HOUR
    WHERE 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) <= 200
    GROUP BY ALL)
SELECT report_id_pk, coalesce(n, 0) AS n_forerunners, latest_forerunner FROM used LEFT JOIN earlier USING (report_id_pk)
