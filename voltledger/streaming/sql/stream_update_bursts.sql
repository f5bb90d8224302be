WITH marked AS (
    SELECT *, updated_at >= lag(updated_at) OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at, seq)
                            + INTERVAL 24 HOURS AS after_gap
    FROM (SELECT DISTINCT seq, dol_vehicle_id, updated_at FROM feed_records)
    WHERE dol_vehicle_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT dol_vehicle_id, min(updated_at) AS first_at, max(updated_at) AS last_at, count(*) AS records
FROM (SELECT *, count(*) FILTER (after_gap)
                    OVER (PARTITION BY dol_vehicle_id ORDER BY updated_at, seq) AS burst_no
      FROM marked)
GROUP BY dol_vehicle_id, burst_no
HAVING records > 1
