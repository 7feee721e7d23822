WITH lines AS (
    SELECT file_name, reason, if(reason IS NULL, try_cast(f[1] AS BIGINT), NULL) AS dr_no,
           CASE WHEN reason IS NULL AND regexp_matches(f[2], '^\d\d/\d\d/\d{4}') AND substr(f[2], 7, 4) != '0000'
                THEN try_strptime(left(f[2], 10), '%m/%d/%Y')::DATE END AS date_reported
    FROM ({{csv_verdicts}}))
SELECT file_name, count(*) - count(reason) AS n_good, count(reason) AS n_bad, count(DISTINCT dr_no) AS n_reports,
       min(date_reported) AS first_reported, max(date_reported) AS last_reported
FROM lines GROUP BY ALL
