SELECT *
FROM stored_report
LEFT JOIN stored_area ON area_id_fk = area_id_pk
LEFT JOIN stored_premisis ON premisis_id_fk = premisis_id_pk
LEFT JOIN stored_weapon ON weapon_id_fk = weapon_id_pk
LEFT JOIN stored_location ON location_id_fk = location_id_pk
LEFT JOIN stored_status USING (status_code)
LEFT JOIN (
    SELECT report_id_fk, list(crime_id_fk ORDER BY crime_id_fk) AS codes, list(crime_desc ORDER BY crime_id_fk) AS descs
    FROM stored_crime_report LEFT JOIN stored_crime ON crime_id_fk = crime_id_pk
    GROUP BY ALL) ON report_id_fk = report_id_pk
