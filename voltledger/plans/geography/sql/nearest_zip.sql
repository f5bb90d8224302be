WITH measured AS (
    SELECT id, vehicle.zip_code, centre.zip_code AS nearest_zip,
           round(1000 * 12742 * asin(sqrt(least(1,
               sin(radians(latitude - centre_latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(centre_latitude))
                   * sin(radians(longitude - centre_longitude) / 2) ** 2))))::BIGINT AS metres
    FROM ${located_vehicles} vehicle
    LEFT JOIN ${zip_centres} centre ON regexp_full_match(centre.zip_code, '[0-9]{5}')
    WHERE NOT regexp_full_match(ifnull(vehicle.zip_code, ''), '[0-9]{5}') OR vehicle.zip_code = '00000'
)
SELECT id, zip_code, nearest_zip, if(nearest_zip IS NULL, NULL, metres) AS distance_m
FROM measured
QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, nearest_zip) = 1
