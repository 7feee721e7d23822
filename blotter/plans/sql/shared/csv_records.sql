SELECT try_cast(f[1] AS BIGINT) AS dr_no, f[2] AS date_rptd, f[3] AS date_occ, f[4] AS time_occ,
       try_cast(f[5] AS BIGINT) AS area, f[6] AS area_name, try_cast(f[7] AS BIGINT) AS crm_cd, f[8] AS crm_cd_desc,
       try_cast(f[9] AS INT) AS vict_age, f[10] AS vict_sex, f[11] AS vict_descent,
       try_cast(f[12] AS BIGINT) AS premis_cd, f[13] AS premis_desc,
       try_cast(f[14] AS BIGINT) AS weapon_used_cd, f[15] AS weapon_desc, f[16] AS status, f[17] AS status_desc,
       try_cast(f[18] AS BIGINT) AS crm_cd_1, try_cast(f[19] AS BIGINT) AS crm_cd_2,
       try_cast(f[20] AS BIGINT) AS crm_cd_3, try_cast(f[21] AS BIGINT) AS crm_cd_4,
       f[22] AS location, try_cast(f[23] AS DOUBLE) AS lat, try_cast(f[24] AS DOUBLE) AS lon
FROM ({{csv_verdicts}})
WHERE reason IS NULL
