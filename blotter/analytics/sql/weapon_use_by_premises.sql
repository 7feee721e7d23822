WITH kinds AS (
    SELECT premisis_id_fk AS premisis_id, count(*) AS n_reports, count(weapon_id_fk) / count(*) AS armed_share,
           count(*) FILTER (status_code IN ('AR', 'YA')) / count(*) AS arrest_share
    FROM stored_report GROUP BY ALL),
leaders AS (
    SELECT premisis_id_fk, first(weapon_id_fk ORDER BY n DESC, weapon_id_fk) AS top_weapon_id
    FROM (SELECT premisis_id_fk, weapon_id_fk, count(*) AS n
          FROM stored_report WHERE weapon_id_fk IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT premisis_id, premisis_desc, n_reports, armed_share, arrest_share, top_weapon_id, weapon AS top_weapon
FROM kinds
LEFT JOIN leaders ON premisis_id IS NOT DISTINCT FROM premisis_id_fk
LEFT JOIN stored_premisis ON premisis_id = premisis_id_pk
LEFT JOIN stored_weapon ON top_weapon_id = weapon_id_pk
