SELECT dr_no AS report_id_fk, code AS crime_id_fk, max(len([c FOR c IN codes IF c = code]))::INT AS n_columns
FROM (SELECT dr_no, [crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4] AS codes, unnest(codes) AS code FROM incident_extract)
WHERE dr_no IS NOT NULL
GROUP BY ALL
HAVING n_columns > 1
