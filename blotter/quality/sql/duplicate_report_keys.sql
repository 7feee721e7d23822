SELECT dr_no, sum(n)::BIGINT AS n_rows, count(*) AS n_versions,
       CASE WHEN dr_no IS NULL THEN 'null_key' WHEN count(*) = 1 THEN 'copies' ELSE 'conflict' END AS problem
FROM (SELECT *, count(*) AS n FROM incident_extract GROUP BY ALL)
GROUP BY dr_no
HAVING sum(n) > 1 OR dr_no IS NULL
