SELECT lag(zip_code) OVER history AS source, zip_code AS target
FROM ${vehicle_versions}
WINDOW history AS (PARTITION BY dol_vehicle_id ORDER BY version)
QUALIFY vin_1_10 = lag(vin_1_10) OVER history AND source NOT IN ('', target) AND target <> ''
