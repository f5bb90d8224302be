SELECT a.id, count(DISTINCT b.dol_vehicle_id) AS candidates,
       if(candidates = 1, min(b.dol_vehicle_id), NULL) AS matched_key
FROM registrations a
LEFT JOIN registrations b
  ON a.vin_1_10 = b.vin_1_10 AND a.zip_code = b.zip_code AND ifnull(a.base_msrp = b.base_msrp, true)
WHERE a.dol_vehicle_id IS NULL
GROUP BY a.id
