SELECT area, status, count(*) AS n_reports
FROM (FROM incident_feed WHERE dr_no IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY change_id DESC) = 1)
GROUP BY ALL
