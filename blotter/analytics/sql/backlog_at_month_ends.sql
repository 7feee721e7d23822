SELECT month_start, area, count(*) AS n_reports, count(*) FILTER (status = 'OP') AS n_open
FROM (SELECT month_start, area, status
      FROM (SELECT DISTINCT date_trunc('month', published_at)::DATE AS month_start FROM incident_feed)
      JOIN incident_feed ON published_at < month_start + INTERVAL 1 MONTH
      WHERE dr_no IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY month_start, dr_no ORDER BY change_id DESC) = 1)
GROUP BY ALL
