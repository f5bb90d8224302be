SELECT DISTINCT seq, dol_vehicle_id, id,
       stored.electric_utility AS old_utility, record.electric_utility AS new_utility,
       stored.county AS old_county, record.county AS new_county, updated_at
FROM feed_records record
JOIN (FROM registrations QUALIFY id = max(id) OVER (PARTITION BY dol_vehicle_id)) stored
USING (dol_vehicle_id)
WHERE old_utility NOT IN ('', new_utility) AND new_utility <> ''
