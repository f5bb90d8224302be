SELECT lookup, id, dol_vehicle_id, county, city, zip_code, latitude, longitude, make, model
FROM (
    SELECT *, unnest([
        if(dol_vehicle_id = '999999999', 'key', NULL),
        if(latitude BETWEEN 47 AND 48 AND longitude BETWEEN -123 AND -121.5, 'box', NULL),
        if(county = 'Prellugarth', 'county', NULL),
        if(zip_code = '70624', 'zip', NULL),
        if(city = 'Orvicombe' AND make = 'ORVELVION' AND model = 'VASKIXOR', 'city_model', NULL)
    ]) AS lookup
    FROM ${load_feed_records}
)
WHERE lookup IS NOT NULL
