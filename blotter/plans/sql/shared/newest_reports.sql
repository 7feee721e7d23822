SELECT * FROM ({{named_reports}})
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY change_id DESC) = 1
