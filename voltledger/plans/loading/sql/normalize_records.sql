SELECT seq, load_id, dol_vehicle_id, vin_1_10, county, city, state, zip_code, legislative_district,
       latitude, longitude, model_year, make, model, ev_type, cafv_type, electric_range, base_msrp,
       electric_utility, faults = '' AS is_valid
FROM ${cleaned_feed}
