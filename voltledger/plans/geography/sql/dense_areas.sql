WITH RECURSIVE dense AS (
    SELECT [floor(latitude * 10), floor(longitude * 10)]::INTEGER[] AS cell, count(*) AS vehicles
    FROM ${located_vehicles}
    GROUP BY cell
    QUALIFY count(*) * 2000 >= sum(count(*)) OVER ()
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM dense a JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reach AS (
    FROM touching
    UNION
    SELECT reach.cell, touching.other FROM reach JOIN touching ON touching.cell = reach.other
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, vehicles,
       area[1] AS area_lat_cell, area[2] AS area_lon_cell,
       count(*) OVER (PARTITION BY area) AS area_cells,
       (sum(vehicles) OVER (PARTITION BY area))::BIGINT AS area_vehicles
FROM dense JOIN (SELECT cell, min(other) AS area FROM reach GROUP BY ALL) USING (cell)
