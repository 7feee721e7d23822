SELECT (published_at::DATE - days_back::INT)::TIMESTAMP AS window_start, area, count(*) AS n_changes,
       count(weapon_used_cd) AS n_armed
FROM (SELECT DISTINCT change_id, published_at, area, weapon_used_cd, unnest(range(7)) AS days_back FROM incident_feed)
GROUP BY ALL
