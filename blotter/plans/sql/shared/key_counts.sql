-- Per table but the links, how the keys of `cleansed` relate to the stored ones. Locations go by name.
WITH held AS (
    SELECT table_name, code AS key FROM ({{stored_code_lists}})
    UNION ALL SELECT 'location', location_name FROM stored_location
    UNION ALL SELECT 'report', report_id_pk::VARCHAR FROM stored_report),
brought AS (
    SELECT table_name, code AS key FROM ({{code_pairs}})
    UNION SELECT 'location', location_name FROM cleansed WHERE location_name IS NOT NULL
    UNION SELECT 'report', dr_no::VARCHAR FROM cleansed WHERE dr_no IS NOT NULL),
added AS (SELECT * FROM brought EXCEPT SELECT * FROM held),
absent AS (SELECT * FROM held WHERE key IS NOT NULL EXCEPT SELECT * FROM brought)
SELECT name AS table_name,
       (SELECT count(*) FROM held WHERE held.table_name = name) AS n_held,
       (SELECT count(*) FROM brought WHERE brought.table_name = name) AS n_brought,
       (SELECT count(*) FROM added WHERE added.table_name = name) AS n_added,
       (SELECT count(*) FROM absent WHERE absent.table_name = name) AS n_absent
FROM unnest(['area', 'premisis', 'weapon', 'status', 'crime', 'location', 'report']) AS names(name)
