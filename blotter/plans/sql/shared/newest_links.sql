SELECT DISTINCT *
FROM (SELECT dr_no AS report_id_fk, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS crime_id_fk
      FROM ({{newest_reports}}))
WHERE crime_id_fk IN (SELECT crm_cd FROM download)
