WITH download AS (FROM incident_extract WHERE NOT {{is_too_long}}), cleansed AS ({{cleansed}})
SELECT table_name, n_held AS rows_before, 0::BIGINT AS rows_when_emptied, n_brought AS rows_after,
       n_absent AS keys_lost
FROM ({{key_counts}})
