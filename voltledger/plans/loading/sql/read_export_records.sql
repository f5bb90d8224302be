WITH layouts AS (
    SELECT file_id, map(list(field_name), list('$[' || cell_index || ']')) AS paths
    FROM ${resolve_field_positions}
    GROUP BY file_id
)
SELECT file_id, record_no,
       cells ->> paths['dol_vehicle_id'] AS dol_vehicle_id,
       cells ->> paths['vin_1_10'] AS vin_1_10,
       cells ->> paths['county'] AS county,
       cells ->> paths['city'] AS city,
       cells ->> paths['state'] AS state,
       cells ->> paths['zip_code'] AS zip_code,
       cells ->> paths['legislative_district'] AS legislative_district,
       cells ->> paths['geocoded_column'] AS geocoded_column,
       cells ->> paths['model_year'] AS model_year,
       cells ->> paths['make'] AS make,
       cells ->> paths['model'] AS model,
       cells ->> paths['ev_type'] AS ev_type,
       cells ->> paths['cafv_type'] AS cafv_type,
       cells ->> paths['electric_range'] AS electric_range,
       cells ->> paths['base_msrp'] AS base_msrp,
       cells ->> paths['electric_utility'] AS electric_utility
FROM ${export_cells}
LEFT JOIN layouts USING (file_id)
