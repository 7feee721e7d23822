-- Every non-null code of `download` with the description in its row.
SELECT * FROM (
    SELECT 'area' AS table_name, area::VARCHAR AS code, area_name AS description FROM download
    UNION ALL SELECT 'premisis', premis_cd::VARCHAR, premis_desc FROM download
    UNION ALL SELECT 'weapon', weapon_used_cd::VARCHAR, weapon_desc FROM download
    UNION ALL SELECT 'status', status, status_desc FROM download
    UNION ALL SELECT 'crime', crm_cd::VARCHAR, crm_cd_desc FROM download)
WHERE code IS NOT NULL
