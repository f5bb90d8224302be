WITH far AS (
    SELECT id, 12742 * asin(sqrt(least(1,
               sin(radians(latitude - centre_latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(centre_latitude))
                   * sin(radians(longitude - centre_longitude) / 2) ** 2))) AS distance_km
    FROM ${located_vehicles} JOIN ${zip_centres} USING (zip_code)
    WHERE distance_km > 50
)
SELECT id, zip_code,
       CASE WHEN latitude + longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN abs(latitude) > 90 AND abs(latitude) <= 180 AND abs(longitude) <= 90 THEN 'swapped'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
            WHEN distance_km IS NOT NULL THEN 'far_from_zip' END AS fault,
       distance_km
FROM registrations LEFT JOIN far USING (id)
WHERE fault IS NOT NULL
