FROM registrations ANTI JOIN feed_records USING (dol_vehicle_id)
WHERE dol_vehicle_id IS NOT NULL
