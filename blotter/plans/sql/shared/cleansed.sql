-- The rows of `download`, cleansed.
SELECT * EXCLUDE (date_rptd, date_occ, time_occ, location, vict_sex, vict_descent),
       CASE WHEN regexp_matches(date_rptd, '^\d\d/\d\d/\d{4}') AND substr(date_rptd, 7, 4) != '0000'
            THEN try_strptime(left(date_rptd, 10), '%m/%d/%Y')::DATE END AS date_reported,
       CASE WHEN regexp_matches(date_occ, '^\d\d/\d\d/\d{4}') AND substr(date_occ, 7, 4) != '0000'
            THEN try_strptime(left(date_occ, 10), '%m/%d/%Y') END
       + to_minutes(CASE WHEN regexp_full_match(time_occ, '\d{1,4}')
                          AND try_cast(time_occ AS INT) < 2400 AND try_cast(time_occ AS INT) % 100 < 60
                         THEN try_cast(time_occ AS INT) // 100 * 60 + try_cast(time_occ AS INT) % 100
                         ELSE 0 END) AS date_occured,
       coalesce(vict_sex, 'X') AS vict_sex,
       coalesce(vict_descent, 'X') AS vict_descent,
       {{location_name}} AS location_name
FROM download
