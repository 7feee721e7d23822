date_reported, date_occured, victim_age, victim_sex, victim_decent, area_id_fk, premisis_id_fk,
weapon_id_fk, location_name, status_code, latitude, longitude
