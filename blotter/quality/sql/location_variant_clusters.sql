WITH RECURSIVE names AS (
    SELECT location_id_pk, regexp_replace(location_name, '\D', '', 'g') AS digits,
           translate(trim(location_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM stored_location WHERE location_name IS NOT NULL),
-- levenshtein counts bytes, so edits of one code point are spelled out.
neighbours AS MATERIALIZED (
    SELECT a.location_id_pk AS one, b.location_id_pk AS other
    FROM names AS a JOIN names AS b ON a.digits = b.digits AND abs(length(a.name) - length(b.name)) <= 1
    WHERE list_bool_or([
        left(a.name, i) = left(b.name, i)
        AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
             OR substr(a.name, i + 1) = substr(b.name, i + 2))
        FOR i IN range(length(a.name) + 1)])),
reached AS (
    SELECT location_id_pk, location_id_pk AS member FROM names
    UNION SELECT location_id_pk, other FROM reached JOIN neighbours ON member = one)
SELECT location_id_pk, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
