SELECT id, dol_vehicle_id, latitude, longitude, zip_code, make, model, ev_type
FROM registrations
WHERE latitude BETWEEN 47 AND 48 AND longitude BETWEEN -123 AND -121.5
