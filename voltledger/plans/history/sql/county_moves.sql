WITH steps AS (
    SELECT dol_vehicle_id, lag(county) OVER history AS from_county, county AS to_county
    FROM ${vehicle_versions}
    WINDOW history AS (PARTITION BY dol_vehicle_id ORDER BY version)
    QUALIFY vin_1_10 = lag(vin_1_10) OVER history
), flows AS (
    SELECT from_county, to_county, count(*) AS moves, count(DISTINCT dol_vehicle_id) AS vehicles
    FROM steps
    WHERE from_county NOT IN ('', to_county) AND to_county <> ''
    GROUP BY ALL
)
SELECT a.*, a.moves - ifnull(b.moves, 0) AS net_moves
FROM flows a LEFT JOIN flows b ON a.from_county = b.to_county AND a.to_county = b.from_county
