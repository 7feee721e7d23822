SELECT crime_id, count(*) AS n_mentions, count(DISTINCT dr_no) AS n_reports,
       crime_id IN (SELECT crime_id_pk FROM stored_crime) AS is_stored
FROM (SELECT dr_no, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS crime_id FROM incident_extract)
ANTI JOIN (SELECT crm_cd AS crime_id FROM incident_extract) USING (crime_id)
WHERE crime_id IS NOT NULL
GROUP BY crime_id
