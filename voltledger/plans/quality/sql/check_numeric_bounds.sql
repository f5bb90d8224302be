SELECT DISTINCT seq, column_name, load_id, dol_vehicle_id,
       CASE column_name WHEN 'model_year' THEN model_year
                        WHEN 'electric_range' THEN electric_range
                        WHEN 'base_msrp' THEN base_msrp
                        ELSE geocoded_column END AS raw_value
FROM feed_records
JOIN (SELECT seq, unnest(split(faults, ',')) AS column_name FROM ${cleaned_feed}) USING (seq)
WHERE column_name NOT IN ('', 'ev_type')
