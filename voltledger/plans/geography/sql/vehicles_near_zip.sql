SELECT centre.*, count(id) AS vehicles,
       count(id) FILTER (vehicle.zip_code IS DISTINCT FROM centre.zip_code) AS from_other_zips,
       count(id) FILTER (ev_type = 'Battery Electric Vehicle (BEV)') AS bev
FROM ${zip_centres} centre
LEFT JOIN ${located_vehicles} vehicle
  ON latitude BETWEEN centre_latitude - 0.1 AND centre_latitude + 0.1
 AND 12742 * asin(sqrt(least(1,
         sin(radians(latitude - centre_latitude) / 2) ** 2
         + cos(radians(latitude)) * cos(radians(centre_latitude))
             * sin(radians(longitude - centre_longitude) / 2) ** 2))) <= 10
GROUP BY ALL
