WITH records AS ({{csv_records}}),
download AS (FROM records WHERE NOT {{is_too_long}}),
cleansed AS ({{cleansed}})
SELECT table_name, n_held AS rows_before, n_brought AS rows_staged, n_added AS rows_inserted,
       n_held + n_added AS rows_after
FROM ({{key_counts}})
UNION ALL SELECT 'bad_lines', 0, count(*), count(*), count(*) FROM ({{csv_verdicts}}) WHERE reason IS NOT NULL
UNION ALL SELECT 'too_long', 0, count(*), count(*), count(*) FROM records WHERE {{is_too_long}}
