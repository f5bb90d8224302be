SELECT dol_vehicle_id, updated_at AS last_seen, county,
       ((max(epoch_us(updated_at)) OVER () - epoch_us(updated_at)) // 86400000000)::INTEGER AS silent_days
FROM feed_records
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at DESC, seq DESC) = 1
    AND dol_vehicle_id IS NOT NULL AND silent_days >= 60
