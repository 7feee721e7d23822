SELECT report_id_pk, {{report_values}}
FROM stored_report LEFT JOIN stored_location ON location_id_fk = location_id_pk
