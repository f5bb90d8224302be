WITH accepted AS (
    FROM ${cleaned_exports} QUALIFY bool_and(faults = '') OVER (PARTITION BY file_id)
)
SELECT file_id, record_no, dol_vehicle_id, vin_1_10, county, city, state, zip_code, legislative_district,
       latitude, longitude, model_year, make, model, ev_type, cafv_type, electric_range, base_msrp,
       electric_utility
FROM accepted
QUALIFY dol_vehicle_id IS NULL
     OR row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY file_id DESC, record_no DESC) = 1
