-- Each report's codes in `links` as text.
SELECT report_id_fk AS report_id_pk, string_agg(crime_id_fk::VARCHAR, ',' ORDER BY crime_id_fk) AS crime_ids
FROM links GROUP BY ALL
