WITH download AS (FROM incident_extract)
SELECT table_name, code, if(staged.code IS NULL, held.description, staged.description) AS description,
       CASE WHEN held.code IS NULL THEN 'inserted' WHEN staged.code IS NULL THEN 'kept'
            WHEN held.description IS DISTINCT FROM staged.description THEN 'updated' ELSE 'unchanged' END AS action
FROM ({{stored_code_lists}}) AS held FULL JOIN ({{code_lists}}) AS staged USING (table_name, code)
