SELECT report_id_pk AS dr_no, strftime(date_reported, '%m/%d/%Y 12:00:00 AM') AS date_rptd,
       strftime(date_occured, '%m/%d/%Y 12:00:00 AM') AS date_occ, strftime(date_occured, '%H%M') AS time_occ,
       area_id_fk AS area, nullif(area_name, '') AS area_name, codes[1] AS crm_cd, nullif(descs[1], '') AS crm_cd_desc,
       victim_age AS vict_age, nullif(victim_sex, '') AS vict_sex, nullif(victim_decent, '') AS vict_descent,
       premisis_id_fk AS premis_cd, nullif(premisis_desc, '') AS premis_desc,
       weapon_id_fk AS weapon_used_cd, nullif(weapon, '') AS weapon_desc,
       nullif(status_code, '') AS status, nullif(status_desc, '') AS status_desc,
       codes[1] AS crm_cd_1, codes[2] AS crm_cd_2, codes[3] AS crm_cd_3, codes[4] AS crm_cd_4,
       nullif(location_name, '') AS location, latitude AS lat, longitude AS lon
FROM ({{described_reports}})
