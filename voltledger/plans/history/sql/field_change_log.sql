SELECT seq, field_name, dol_vehicle_id,
       lag(seq) OVER history AS previous_seq, lag(new_value) OVER history AS old_value, new_value
FROM (SELECT DISTINCT * EXCLUDE (load_id, updated_at) FROM feed_records WHERE dol_vehicle_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (COLUMNS(* EXCLUDE (seq, dol_vehicle_id))))
WINDOW history AS (PARTITION BY dol_vehicle_id, field_name ORDER BY seq)
QUALIFY previous_seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
