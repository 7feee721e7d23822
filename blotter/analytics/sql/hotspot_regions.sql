WITH RECURSIVE cells AS (
    SELECT floor(latitude * 200)::INT AS cell_y, floor(longitude * 200)::INT AS cell_x, count(*) AS n_reports
    FROM stored_report WHERE {{is_known_point}} GROUP BY ALL),
dense AS (FROM cells WHERE n_reports > (SELECT avg(n_reports) FROM cells)),
reached AS (
    SELECT *, cell_y AS y, cell_x AS x, n_reports AS n FROM dense
    UNION
    SELECT reached.cell_y, reached.cell_x, reached.n_reports, dense.*
    FROM reached JOIN dense ON dense.cell_y BETWEEN y - 1 AND y + 1 AND dense.cell_x BETWEEN x - 1 AND x + 1)
SELECT cell_y, cell_x, n_reports, min(y) AS region_y, first(x ORDER BY y, x) AS region_x,
       count(*) AS region_cells, sum(n)::BIGINT AS region_reports
FROM reached GROUP BY ALL
