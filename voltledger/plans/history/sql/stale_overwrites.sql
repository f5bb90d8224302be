SELECT seq, dol_vehicle_id, load_id, updated_at, max(updated_at) OVER history AS newest_before,
       (epoch_us(newest_before) - epoch_us(updated_at)) // 1000000 AS seconds_behind,
       lead(seq) OVER history IS NULL AS is_final
FROM (SELECT DISTINCT * FROM feed_records WHERE dol_vehicle_id IS NOT NULL)
WINDOW history AS (PARTITION BY dol_vehicle_id ORDER BY seq)
QUALIFY updated_at < newest_before
