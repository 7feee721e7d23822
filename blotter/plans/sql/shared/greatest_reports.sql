SELECT * FROM ({{named_reports}})
QUALIFY row_number() OVER (
    PARTITION BY dr_no
    ORDER BY date_reported DESC, date_occured DESC, victim_age DESC, victim_sex DESC, victim_decent DESC,
             area_id_fk DESC, premisis_id_fk DESC, weapon_id_fk DESC, location_name DESC, status_code DESC,
             latitude DESC, longitude DESC, crm_cd_1 DESC, crm_cd_2 DESC, crm_cd_3 DESC, crm_cd_4 DESC) = 1
