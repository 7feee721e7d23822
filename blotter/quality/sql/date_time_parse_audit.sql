SELECT column_name,
       CASE WHEN value IS NULL OR value = '' THEN 'missing'
            WHEN column_name != 'time_occ'
            THEN if(regexp_matches(value, '^\d\d/\d\d/\d{4}') AND year(try_strptime(left(value, 10), '%m/%d/%Y')) > 0,
                    'valid', 'invalid')
            WHEN length(value) > 4 THEN 'invalid'
            WHEN NOT regexp_full_match(lpad(value, 4, '0'), '([01]\d|2[0-3])[0-5]\d') THEN 'invalid'
            WHEN lpad(value, 4, '0') = '0000' THEN 'midnight'
            WHEN length(value) < 4 THEN 'padded'
            ELSE 'valid' END AS outcome,
       count(*) AS n_rows, count(DISTINCT value) AS n_values, min(value) AS example
FROM (SELECT unnest(['date_rptd', 'date_occ', 'time_occ']) AS column_name,
             unnest([date_rptd, date_occ, time_occ]) AS value
      FROM incident_extract)
GROUP BY ALL
