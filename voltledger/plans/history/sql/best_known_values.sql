WITH versions AS (
    SELECT dol_vehicle_id, version,
           nullif(COLUMNS('^(vin_1_10|county|city|state|zip_code|make|model|electric_utility)$'), '') AS '\1'
    FROM ${vehicle_versions}
), best AS (
    SELECT dol_vehicle_id, arg_max(COLUMNS(* EXCLUDE (dol_vehicle_id, version)), version),
           count(*) AS versions,
           arg_max(list_count([vin_1_10, county, city, state, zip_code, make, model, electric_utility]),
                   version) AS filled_at_last
    FROM versions
    GROUP BY dol_vehicle_id
)
SELECT * EXCLUDE (filled_at_last),
       (list_count([vin_1_10, county, city, state, zip_code, make, model, electric_utility])
           - filled_at_last)::INTEGER AS restored
FROM best
