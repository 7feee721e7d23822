WITH download AS (FROM incident_feed)
SELECT DISTINCT change_id, column_name, code, dr_no, published_at FROM ({{unknown_codes}})
