SELECT load_id,
       (SELECT ifnull(max(id), 0) FROM registrations) + row_number() OVER (ORDER BY load_id, seq) AS id,
       dol_vehicle_id, created_at
FROM (FROM ${offered_feed} QUALIFY bool_and(faults = '') OVER (PARTITION BY load_id))
