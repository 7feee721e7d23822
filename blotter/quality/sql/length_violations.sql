SELECT dr_no, column_name, length(value)::INT AS value_length,
       if(column_name IN ('status', 'vict_sex', 'vict_descent'), 2, 255) AS max_length
FROM (SELECT * REPLACE ({{location_name}} AS location) FROM incident_extract)
UNPIVOT (value FOR column_name IN (
    area_name, crm_cd_desc, premis_desc, weapon_desc, status_desc, location, status, vict_sex, vict_descent))
WHERE value_length > max_length
