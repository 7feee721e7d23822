WITH held (table_name, key, too_long) AS (
    SELECT 'area', area_id_pk::VARCHAR, length(area_name) > 255 FROM stored_area
    UNION ALL SELECT 'premisis', premisis_id_pk, length(premisis_desc) > 255 FROM stored_premisis
    UNION ALL SELECT 'weapon', weapon_id_pk, length(weapon) > 255 FROM stored_weapon
    UNION ALL SELECT 'status', status_code, length(status_code) > 2 OR length(status_desc) > 255 FROM stored_status
    UNION ALL SELECT 'crime', crime_id_pk, length(crime_desc) > 255 FROM stored_crime
    UNION ALL SELECT 'location', location_id_pk, length(location_name) > 255 FROM stored_location
    UNION ALL SELECT 'crime_report', report_id_fk || ':' || crime_id_fk, false FROM stored_crime_report
    UNION ALL
    SELECT 'report', report_id_pk, greatest(length(victim_sex), length(victim_decent), length(status_code)) > 2
    FROM stored_report),
referred (table_name, key) AS (
    SELECT 'area', area_id_fk::VARCHAR FROM stored_report
    UNION SELECT 'premisis', premisis_id_fk FROM stored_report
    UNION SELECT 'weapon', weapon_id_fk FROM stored_report
    UNION SELECT 'status', status_code FROM stored_report
    UNION SELECT 'location', location_id_fk FROM stored_report
    UNION SELECT 'report', report_id_fk FROM stored_crime_report
    UNION SELECT 'crime', crime_id_fk FROM stored_crime_report),
repeated AS (SELECT table_name, key FROM held GROUP BY ALL HAVING count(key) > 1),
missing AS (FROM referred ANTI JOIN held USING (table_name, key))
SELECT name AS table_name,
       (SELECT count(*) FROM held WHERE table_name = name) AS n_rows,
       (SELECT count(*) FROM held WHERE table_name = name AND key IS NULL) AS null_keys,
       (SELECT count(*) FROM repeated WHERE table_name = name) AS repeated_keys,
       (SELECT count(key) FROM missing WHERE table_name = name) AS missing_keys,
       (SELECT count(*) FROM held WHERE table_name = name AND too_long) AS too_long_rows
FROM unnest(['area', 'premisis', 'weapon', 'status', 'crime', 'location', 'report', 'crime_report']) names (name)
