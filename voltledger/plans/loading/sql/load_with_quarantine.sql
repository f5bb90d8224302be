SELECT seq, dol_vehicle_id,
       CASE WHEN faults <> '' THEN 'quarantined'
            WHEN dol_vehicle_id IS NULL THEN 'inserted'
            WHEN seq < max(seq) FILTER (faults = '') OVER (PARTITION BY dol_vehicle_id) THEN 'superseded'
            WHEN dol_vehicle_id IN (SELECT dol_vehicle_id FROM registrations) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       nullif(faults, '') AS reasons
FROM ${cleaned_feed}
