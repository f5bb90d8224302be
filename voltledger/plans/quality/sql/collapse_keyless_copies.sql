SELECT unnest(ids[2:]) AS id, ids[1] AS kept_id, len(ids) AS copies
FROM (
    SELECT * EXCLUDE (id, created_at), list(id ORDER BY id) AS ids
    FROM registrations
    WHERE dol_vehicle_id IS NULL
    GROUP BY ALL
)
