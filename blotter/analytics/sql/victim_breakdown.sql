SELECT grouping(victim_sex, victim_decent, age_band)::INT AS totals, victim_sex, victim_decent, age_band,
       count(*) AS n_reports, count(weapon_id_fk) AS n_armed, avg(age) AS mean_age
FROM (SELECT *, if(victim_age > 0, victim_age, NULL) AS age, age // 10 * 10 AS age_band FROM stored_report)
GROUP BY CUBE (victim_sex, victim_decent, age_band)
HAVING count(*) > 0
