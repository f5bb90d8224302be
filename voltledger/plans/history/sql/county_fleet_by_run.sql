WITH runs AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS previous_id FROM load_runs
), placed AS (
    SELECT runs.*, ifnull(county, 'Unknown') AS county
    FROM runs JOIN ${vehicle_versions} v ON v.load_id IS NULL OR v.load_id <= runs.load_id
    QUALIFY row_number() OVER (PARTITION BY runs.load_id, dol_vehicle_id
                               ORDER BY v.load_id DESC NULLS LAST, version DESC) = 1
), counts AS (
    SELECT *, count(*) AS vehicles FROM placed GROUP BY ALL
)
SELECT a.load_id, a.county, a.vehicles,
       if(a.previous_id IS NULL, NULL, a.vehicles - ifnull(b.vehicles, 0)) AS net_change
FROM counts a LEFT JOIN counts b ON b.load_id = a.previous_id AND b.county = a.county
