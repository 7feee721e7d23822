coalesce(
    greatest(length(area_name), length(crm_cd_desc), length(premis_desc), length(weapon_desc),
             length(status_desc), length({{location_name}})) > 255
    OR greatest(length(status), length(vict_sex), length(vict_descent)) > 2,
    false)
