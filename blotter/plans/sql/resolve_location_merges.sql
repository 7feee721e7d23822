WITH RECURSIVE merges AS (
    SELECT location_id, arg_max(new_location_id, request_id) AS target
    FROM key_requests
    WHERE action = 'merge' AND location_id IS NOT NULL AND new_location_id IS NOT NULL
    GROUP BY ALL),
ends AS (
    SELECT location_id, target AS final_id, 1::BIGINT AS n_steps
    FROM merges WHERE target NOT IN (SELECT location_id FROM merges)
    UNION ALL
    SELECT merges.location_id, final_id, n_steps + 1 FROM merges JOIN ends ON target = ends.location_id)
SELECT location_id, final_id, n_steps, final_id IS NULL AS endless,
       (SELECT count(*) FROM stored_report WHERE location_id_fk = merges.location_id) AS n_reports
FROM merges LEFT JOIN ends USING (location_id)
