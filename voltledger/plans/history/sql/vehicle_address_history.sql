WITH marked AS (
    SELECT *, [state, county, city, zip_code] IS DISTINCT FROM lag([state, county, city, zip_code])
                  OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at, seq) AS arrives
    FROM (SELECT DISTINCT * FROM feed_records)
    WHERE dol_vehicle_id IS NOT NULL AND updated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (arrives)
                  OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at, seq) AS version_no
    FROM marked
)
SELECT dol_vehicle_id, version_no, state, county, city, zip_code, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY dol_vehicle_id ORDER BY version_no) AS valid_to,
       count(*) AS records
FROM numbered
GROUP BY dol_vehicle_id, version_no, state, county, city, zip_code
