WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY dol_vehicle_id, vin_1_10) AS n
    FROM (SELECT DISTINCT * FROM feed_records)
)
SELECT dol_vehicle_id, count(*) AS records, count(DISTINCT vin_1_10) AS vins,
       count(DISTINCT load_id) AS loads,
       first(vin_1_10 ORDER BY n DESC, vin_1_10) FILTER (vin_1_10 IS NOT NULL) AS top_vin,
       count(*) / (SELECT count(*) FROM records) AS feed_share
FROM records
WHERE dol_vehicle_id IS NOT NULL
GROUP BY dol_vehicle_id
HAVING vins > 1
