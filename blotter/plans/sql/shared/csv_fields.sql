-- The lines that aren't skipped, with their unquoted fields `f`, null where empty.
SELECT *, [nullif(CASE WHEN field LIKE '"%'
                       THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                       ELSE field END, '')
           FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS f
FROM incident_csv_lines
WHERE trim(line, ' ') != '' AND line != {{csv_header}}
