SELECT report_id_pk, date_reported, date_occured, victim_age, victim_sex, victim_decent, area_name, premisis_desc,
       weapon, location_name, status_desc, latitude, longitude, coalesce(len(codes), 0) AS n_crimes,
       coalesce(array_to_string(descs, '; '), '') AS crime_descs
FROM ({{described_reports}})
