WITH download AS (FROM incident_extract)
SELECT *, count(*) OVER (PARTITION BY table_name, code) AS n_descriptions
FROM (SELECT *, count(*) AS n_rows FROM ({{code_pairs}}) GROUP BY ALL)
QUALIFY n_descriptions > 1
