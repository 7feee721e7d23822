WITH download AS (FROM incident_extract)
SELECT dr_no, date_reported, date_occured, area, area_name, crm_cd, crm_cd_desc, vict_age, vict_sex, vict_descent,
       premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc,
       crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location_name, lat, lon
FROM ({{cleansed}})
