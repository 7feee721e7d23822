SELECT crime_id_pk, crime_desc, count(DISTINCT dr_no) AS n_reports
FROM (SELECT crm_cd AS crime_id_pk, max(crm_cd_desc) AS crime_desc FROM incident_extract GROUP BY ALL)
JOIN (SELECT dr_no, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS crime_id_pk
      FROM incident_extract WHERE dr_no IS NOT NULL) USING (crime_id_pk)
GROUP BY ALL
