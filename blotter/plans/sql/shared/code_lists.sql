SELECT table_name, code, max(description) AS description FROM ({{code_pairs}}) GROUP BY ALL
