-- Upserts the caller's relation offered, in order of load_id and place, into its relation stored.
WITH applied AS (
    SELECT *, (SELECT ifnull(max(id), 0) FROM stored) + row_number() OVER (ORDER BY load_id, place) AS id
    FROM offered
    WHERE load_id NOT IN (SELECT load_id FROM offered WHERE faults <> '')
), changes AS (
    SELECT * REPLACE (first(id) OVER oldest AS id, first(created_at) OVER oldest AS created_at)
    FROM applied
    WINDOW oldest AS (PARTITION BY dol_vehicle_id, if(dol_vehicle_id IS NULL, applied.id, 0)
                      ORDER BY applied.id)
    QUALIFY lead(applied.id) OVER oldest IS NULL
)
SELECT id, dol_vehicle_id, vin_1_10, county, city, state, zip_code, legislative_district,
       latitude, longitude, model_year, make, model, ev_type, cafv_type, electric_range, base_msrp,
       electric_utility, created_at
FROM (
    FROM stored ANTI JOIN changes USING (dol_vehicle_id)
    UNION ALL BY NAME
    SELECT changes.* REPLACE (stored.id AS id, stored.created_at AS created_at)
    FROM stored JOIN changes USING (dol_vehicle_id)
    UNION ALL BY NAME
    FROM changes ANTI JOIN stored USING (dol_vehicle_id)
)
