SELECT report_id_pk, date_reported, status_code, count(report_id_fk) AS n_links
FROM stored_report
ANTI JOIN incident_extract ON dr_no = report_id_pk
LEFT JOIN stored_crime_report ON report_id_fk = report_id_pk
GROUP BY ALL
