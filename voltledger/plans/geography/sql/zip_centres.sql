SELECT zip_code, median(latitude::DOUBLE) AS centre_latitude, median(longitude::DOUBLE) AS centre_longitude
FROM ${located_vehicles}
WHERE zip_code NOT IN ('', '00000')
GROUP BY ALL
