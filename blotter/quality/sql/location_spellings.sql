SELECT {{location_name}} AS location_name, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
       first(location ORDER BY n DESC, location) AS top_spelling, max(n) AS top_rows
FROM (SELECT location, count(*) AS n FROM incident_extract WHERE location IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
