-- The rows of `download` once for each column whose code the stored code lists lack.
SELECT *
FROM (SELECT *,
             unnest(['area', 'premis_cd', 'weapon_used_cd', 'status', 'crm_cd_1', 'crm_cd_2', 'crm_cd_3', 'crm_cd_4'])
                 AS column_name,
             unnest(['area', 'premisis', 'weapon', 'status', 'crime', 'crime', 'crime', 'crime']) AS table_name,
             unnest([area, premis_cd, weapon_used_cd]::VARCHAR[] || [status]
                    || [crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]::VARCHAR[]) AS code
      FROM download)
ANTI JOIN ({{stored_code_lists}}) USING (table_name, code)
WHERE code IS NOT NULL
