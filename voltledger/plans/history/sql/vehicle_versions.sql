SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY seq NULLS FIRST, id) AS version
FROM (FROM registrations UNION ALL BY NAME SELECT DISTINCT * FROM feed_records)
WHERE dol_vehicle_id IS NOT NULL
