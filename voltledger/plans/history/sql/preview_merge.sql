WITH stored AS (
    SELECT * EXCLUDE (created_at) FROM registrations WHERE dol_vehicle_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY dol_vehicle_id)
), offered AS (
    SELECT * EXCLUDE (load_id, updated_at, faults)
    FROM ${cleaned_feed}
    WHERE dol_vehicle_id IS NOT NULL AND faults = ''
    QUALIFY seq = max(seq) OVER (PARTITION BY dol_vehicle_id)
), differences AS (
    SELECT dol_vehicle_id, string_agg(name, ',' ORDER BY name) AS changed_columns,
           count(*) FILTER (new_value IS NULL) AS erased
    FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM stored)
          UNPIVOT INCLUDE NULLS (old_value FOR name IN (COLUMNS(* EXCLUDE (dol_vehicle_id)))))
    JOIN (FROM (SELECT COLUMNS(*)::VARCHAR FROM offered)
          UNPIVOT INCLUDE NULLS (new_value FOR name IN (COLUMNS(* EXCLUDE (dol_vehicle_id)))))
    USING (dol_vehicle_id, name)
    WHERE old_value IS DISTINCT FROM new_value
    GROUP BY ALL
)
SELECT dol_vehicle_id, id, seq,
       CASE WHEN id IS NULL THEN 'insert' WHEN seq IS NULL THEN 'absent'
            WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'update' END AS merge_action,
       changed_columns, ifnull(erased, 0)::INTEGER AS erased
FROM stored FULL JOIN offered USING (dol_vehicle_id) LEFT JOIN differences USING (dol_vehicle_id)
